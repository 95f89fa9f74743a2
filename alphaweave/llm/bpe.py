"""Byte-level BPE encoding and decoding with one encoding per distinct word of the corpus.

Texts are split in blocks of documents. Each block deals its distinct pre-tokens to shards by
their hash; the task that owns a shard encodes every distinct word once and sends the ids
back; the block then lays them out by position. A frequent word travels once per block, not
once per occurrence, so no word is a hot key, and no text is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.pieces import PATTERN, SLICE_BYTES, distinct_pieces, slices, tidy
from alphaweave.llm.words import running_hash, span_hashes

BLOCK_BYTES = 8 << 20
#: Parts of the vocabulary. A task holds the distinct words of one part at a time.
SHARDS = 1 << 10
#: Encoded words that a task holds at most; beyond it forgets them and starts anew.
HELD_WORDS = 500_000


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and ids of a rank file's lines (one base64 token and its id each)."""
    pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return parse_ranks(lines)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """Runs of about BLOCK_BYTES of text with a number that a re-run task repeats."""
    number = TaskContext.get().partitionId() << 32
    ids, texts, held = [], [], 0
    for batch in batches:
        at = 0
        for part in slices(batch.column(1), BLOCK_BYTES // 4):
            ids.append(batch.column(0).slice(at, len(part)))
            texts.append(part)
            at += len(part)
            held += pc.sum(pc.binary_length(part)).as_py() or 0
            if held >= BLOCK_BYTES:
                yield number, pa.concat_arrays(ids), pa.concat_arrays(texts)
                number, ids, texts, held = number + 1, [], [], 0
    if texts:
        yield number, pa.concat_arrays(ids), pa.concat_arrays(texts)


def _shards(words: pa.Array) -> np.ndarray:
    """The shard of every word: a hash of its bytes."""
    cuts = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    cuts = cuts.astype(np.int64)
    return (span_hashes(running_hash(data), cuts[:-1], cuts[1:]) % np.uint64(SHARDS)).astype("<u2")


def _planes(values: np.ndarray) -> bytes:
    """32-bit integers by byte plane: those of small values are mostly zeros and shrink well."""
    return np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    flat = np.frombuffer(planes, np.uint8).reshape(4, -1)
    return np.ascontiguousarray(flat.T).view("<i4").ravel()


@tidy
def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block, one row per shard: their sizes, and their bytes."""
    for block, _, texts in _blocks(batches):
        words = distinct_pieces(texts)[0]
        shards = _shards(words)
        counts = np.bincount(shards, minlength=SHARDS)
        dealt = words.cast(pa.binary()).take(pa.array(np.argsort(shards, kind="stable")))
        sizes = pc.binary_length(dealt).to_numpy(zero_copy_only=False)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(held), block)), pa.array(held.astype(np.int32)),
             pa.array([_planes(part) for part in np.split(sizes, np.cumsum(counts[held])[:-1])],
                      pa.binary()),
             gather(dealt, np.arange(len(dealt)), counts[held])],
            ["block", "shard", "sizes", "data"])


@tidy
def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's documents, the shard of each distinct word, and which word is where."""
    for block, ids, texts in _blocks(batches):
        words, places, counts = distinct_pieces(texts)
        # Frequent words come early, so the places' high bytes are mostly alike.
        packed = pa.compress(_planes(places), "zstd", asbytes=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([_shards(words).tobytes()]),
             pa.array([ids.to_pylist()], pa.list_(pa.int64())),
             pa.array([counts.tolist()], pa.list_(pa.int64())), pa.array([packed])],
            ["block", "shards", "doc_ids", "n_pieces", "places"])


def gather(values: pa.Array, places: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join ``values[places]`` (binary) end to end, ``counts`` of them for each result."""
    taken = values.take(pa.array(places))
    sizes = pc.binary_length(taken).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    cuts = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])].astype(np.int32)
    data = taken.buffers()[2] or pa.py_buffer(b"")
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts),
                                       [None, pa.py_buffer(cuts), data])


def encode_documents(documents: DataFrame, ranks: dict[bytes, int],
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text; returns ``doc_id`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. A null or empty
    text gives no ids; a repeated row or id gives a row each time. ``documents`` is scanned
    twice and must give the same rows in the same order both times: read it from files (or
    checkpoint it first). A scan that changed between the two raises an error.
    """
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast(ranks)
    # Ids of small vocabularies are shuffled in half the bytes.
    width = "<u2" if max(ranks.values(), default=0) < 1 << 16 else "<u4"
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.col(text_col).alias("text"))

    @tidy
    def encode(batches):
        coder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table.value,
                                  special_tokens={})
        known: dict[bytes, bytes] = {}
        current = None
        for batch in batches:
            sizes, data = [], []
            for shard, lengths, words in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if shard != current or len(known) > HELD_WORDS:
                    known, current = {}, shard
                cuts = np.append(0, np.cumsum(_from_planes(lengths))).tolist()
                found = [words[a:b] for a, b in zip(cuts, cuts[1:])]
                for word in set(found).difference(known):
                    known[word] = np.array(coder.encode_ordinary(word.decode()), width).tobytes()
                coded = [known[word] for word in found]
                sizes.append(_planes(np.fromiter(map(len, coded), np.int32, len(coded))))
                data.append(b"".join(coded))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.binary()),
                 pa.array(data, pa.binary())], ["block", "shard", "sizes", "data"])

    def lay_out(block: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("shard")
        sizes = [_from_planes(s) for s in words["sizes"].to_pylist()]
        row = block.to_pylist()[0] if block.num_rows == 1 else None
        shards = np.frombuffer(row["shards"] if row else b"", "<u2")
        dealt = np.bincount(shards, minlength=SHARDS)
        if row is None or [*map(len, sizes)] != dealt[dealt > 0].tolist():
            raise ValueError("the documents changed between two scans; checkpoint them first")
        cuts = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        dealt = pa.BinaryArray.from_buffers(pa.binary(), len(shards), [
            None, pa.py_buffer(cuts), pa.py_buffer(b"".join(words["data"].to_pylist()))])
        place = np.empty(len(shards), np.int64)
        place[np.argsort(shards, kind="stable")] = np.arange(len(shards))
        counts = np.array(row["n_pieces"], np.int64)
        places = place[_from_planes(pa.decompress(
            row["places"], 4 * int(counts.sum()), "zstd", asbytes=True))]
        ids = gather(dealt, places, counts)
        if width != "<u4":
            wide = np.frombuffer(ids.buffers()[2], width).astype("<u4")
            ends = np.frombuffer(ids.buffers()[1], np.int32) * 2
            ids = pa.BinaryArray.from_buffers(
                pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(wide)])
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": ids})

    # The blocks' rows of a shard follow each other, so that one dictionary serves them all.
    words = (docs.mapInArrow(_words, "block long, shard int, sizes binary, data binary")
             .repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(encode, "block long, shard int, sizes binary, data binary"))
    positions = docs.mapInArrow(_positions, "block long, shards binary, doc_ids array<long>, "
                                            "n_pieces array<long>, places binary")
    return positions.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        lay_out, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids``, by joining the token table.

    The table has one row per vocabulary entry, so each task holds it whole.
    """
    table = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    at = encoded.columns.index("ids")

    @tidy
    def decode(batches):
        tokens = [b""] * (max(table.value.values(), default=-1) + 1)
        for token, rank in table.value.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        for batch in batches:
            for lot in slices(batch.column(at), SLICE_BYTES):
                start = (lot.offset - batch.column(at).offset)
                rows = batch.slice(start, len(lot))
                ids = np.frombuffer(b"".join(lot.to_pylist()), "<u4").astype(np.int64)
                counts = pc.binary_length(lot).to_numpy(zero_copy_only=False) // 4
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, gather(tokens, ids, counts)],
                    [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decode, f"{schema}, decoded binary")
