"""Token ids in fixed-width bit packing, with block offsets for random access.

Every id takes the fewest bits that hold the vocabulary's largest id. A file holds blocks
of whole documents in ascending ``doc_id`` order; each block is one record with the packed
ids, the documents in it and where each begins, so a reader unpacks any document or block
with numpy alone. The records lie in Parquet files, which gives the format Spark's task
commits (a lost executor leaves no half file) and any store that Spark can write to.
"""

from __future__ import annotations

from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alphaweave.llm.pieces import distinct_pieces, slices

BLOCK_IDS = 1 << 20
CACHED_WORDS = 800_000
BLOCK_SCHEMA = ("part int, start long, n_ids long, bits int, "
                "doc_ids array<long>, offsets array<long>, packed binary")


def bits_for(vocabulary_size: int) -> int:
    """Fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids laid end to end with ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                           bitorder="little")[:, :bits]
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; touches only the bytes that hold them."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", stop - start, 2 * start).astype("<u4")
    first = start * bits
    data = np.frombuffer(packed, np.uint8)[first // 8:-(-stop * bits // 8)]
    flat = np.unpackbits(data, bitorder="little")[first % 8:][:(stop - start) * bits]
    rows = np.zeros((stop - start, 32), np.uint8)
    rows[:, :bits] = flat.reshape(-1, bits)
    return np.packbits(rows, axis=1, bitorder="little").view("<u4").ravel()


@cache
def _tokenizer(config: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer of a worker process and its encoded words so far."""
    coder = Tokenizer.from_str(config)
    coder.encode_special_tokens = True
    return coder, {}


def _encode(texts: pa.Array, config: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, ``end_id`` after each, and the number of ids per text."""
    coder, known = _tokenizer(config)
    words, places, counts = distinct_pieces(texts)
    words = words.to_pylist()
    new = [w for w in words if w not in known]
    if len(known) + len(new) > CACHED_WORDS:
        known.clear()
        new = words
    for at in range(0, len(new), 1024):
        lot = new[at:at + 1024]
        known.update((w, array("I", e.ids).tobytes()) for w, e in
                     zip(lot, coder.encode_batch_fast(lot, add_special_tokens=False)))
    coded = [known[w] for w in words]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    begins = np.cumsum(sizes) - sizes
    flat = np.frombuffer(b"".join(coded), np.uint32)
    # Lay the words' ids out by position, leaving one slot after each text for the end id.
    lengths = sizes[places]
    text_of = np.repeat(np.arange(len(counts)), counts)
    at = np.cumsum(lengths) - lengths + text_of
    out = np.full(int(lengths.sum()) + len(counts), end_id, np.uint32)
    step = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(at, lengths) + step] = flat[np.repeat(begins[places], lengths) + step]
    per_text = np.bincount(text_of, weights=lengths, minlength=len(counts)).astype(np.int64) + 1
    return out, per_text


def write_packed(documents: DataFrame, tokenizer_json: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id`` and write the packed blocks to ``path``.

    ``tokenizer_json`` is the content of a tokenizers file. A null text counts as empty and
    has only the end id; rows without ``doc_id`` come first; rows that share a ``doc_id``
    follow each other by text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    bits = bits_for(Tokenizer.from_str(tokenizer_json).get_vocab_size())

    def blocks(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), 4 * BLOCK_IDS):
                docs = batch.column(0).slice(at, len(texts))
                at += len(texts)
                ids, counts = _encode(texts, shared.value, end_id)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start": start,
                    "n_ids": len(ids), "bits": bits, "doc_ids": docs.to_pylist(),
                    "offsets": offsets.tolist(), "packed": pack(ids, bits)}], schema)
                start += len(ids)

    schema = pa.schema([
        ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
        ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())])
    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of packed files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written part: small enough for the driver to add up.
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = dict(zip([r.part for r in totals], np.cumsum([0, *(r.n for r in totals)]).tolist()))

    def unpacked(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["bits"], 0, row["n_ids"])
                cuts = np.array(row["offsets"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(cuts[:-1] + row["start"] + before[row["part"]]),
                     pa.array(np.diff(cuts)), pa.BinaryArray.from_buffers(
                         pa.binary(), len(cuts) - 1,
                         [None, pa.py_buffer((4 * cuts).astype(np.int32)),
                          pa.py_buffer(ids.astype("<u4").tobytes())])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(unpacked, "doc_id long, start long, n_tokens long, ids binary")
