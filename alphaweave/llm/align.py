"""Align the tokens of two tokenizers over the same texts.

Each tokenization of a text is a sparse matrix of tokens by bytes, in compressed rows. The
product of one with the transpose of the other, computed row by row, links the tokens that
overlap and counts the bytes that they share. Where tokens of both end together the text is
cut into groups, the smallest parts that both tokenizers cover with whole tokens. All tokens
of a group are linked through it; such links are counted by products of the tokens-by-groups
matrices and never listed, as a group can be as long as its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.bpe import gather, parse_ranks
from alphaweave.llm.pieces import PATTERN, slices, tidy
from alphaweave.llm.store import stored
from alphaweave.llm.words import sum_by_text

#: Bytes of text whose matrices a task holds at a time; a longer text stays whole.
LOT_BYTES = 1 << 19


class Rows(NamedTuple):
    """A sparse matrix in compressed rows."""

    starts: np.ndarray   #: where each row begins in ``columns``, and the end
    columns: np.ndarray
    values: np.ndarray
    width: int


def incidence(ends: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens that lie end to end and end at ``ends``."""
    n = int(ends[-1]) if len(ends) else 0
    return Rows(np.append(0, ends), np.arange(n), np.ones(n, np.int64), n)


def transposed(matrix: Rows) -> Rows:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    order = np.argsort(matrix.columns, kind="stable")
    starts = np.append(0, np.cumsum(np.bincount(matrix.columns, minlength=matrix.width)))
    return Rows(starts, rows[order], matrix.values[order], len(matrix.starts) - 1)


def product(left: Rows, right: Rows) -> Rows:
    """Row by row: the rows of ``right`` that a row of ``left`` names, scaled and added up."""
    sizes = np.diff(right.starts)[left.columns]
    entry = np.repeat(np.arange(len(sizes)), sizes)
    at = right.starts[left.columns][entry] + np.arange(len(entry)) - (
        np.cumsum(sizes) - sizes)[entry]
    row = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))[entry]
    cell = row * max(right.width, 1) + right.columns[at]
    value = left.values[entry] * right.values[at]
    order = np.argsort(cell, kind="stable")
    cell, value = cell[order], value[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    total = np.add.reduceat(value, first) if len(first) else value
    row, column = np.divmod(cell[first], max(right.width, 1))
    return Rows(np.searchsorted(row, np.arange(len(left.starts))), column, total, right.width)


class Coders(NamedTuple):
    """Both tokenizers, the bytes of their tokens, and the text forms of token ids."""

    first: tiktoken.Encoding
    second: sentencepiece.SentencePieceProcessor
    first_bytes: pa.Array
    second_bytes: pa.Array
    names: pa.Array


@cache
def coders(rank_file: bytes, piece_model: bytes) -> Coders:
    """Tokenizers of a worker process, from the contents of their files."""
    ranks = parse_ranks(rank_file.splitlines())
    first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    first_bytes = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        first_bytes[rank] = token
    second_bytes = [bytes([int(piece[3:-1], 16)]) if second.is_byte(i)
                    else piece.replace("▁", " ").encode()
                    for i, piece in enumerate(map(second.id_to_piece, range(second.get_piece_size())))]
    names = [f"{i}{mark}".encode() for table, marks in ((first_bytes, ",|"), (second_bytes, ",;"))
             for i in range(len(table)) for mark in marks]
    return Coders(first, second, *(pa.array(x, pa.binary()) for x in (first_bytes, second_bytes, names)))


class Alignment(NamedTuple):
    """Tokens of both tokenizers over some texts, which lie end to end."""

    first: np.ndarray          #: token ids of the first tokenizer
    second: np.ndarray
    first_counts: np.ndarray   #: tokens by text
    second_counts: np.ndarray
    first_ends: np.ndarray     #: where each token ends, in bytes
    second_ends: np.ndarray
    cuts: np.ndarray           #: places where tokens of both end: the ends of the groups

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of all overlapping tokens in both lists, and how many bytes they share."""
        links = product(incidence(self.first_ends), transposed(incidence(self.second_ends)))
        return (np.repeat(np.arange(len(self.first)), np.diff(links.starts)), links.columns,
                links.values)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token of both lists."""
        return np.searchsorted(self.cuts, self.first_ends), np.searchsorted(self.cuts, self.second_ends)

    def group_links(self) -> np.ndarray:
        """By text, the number of token pairs that share a group."""
        first, second = self.groups()
        n = len(self.cuts)
        of_text = Rows(np.append(0, np.cumsum(self.first_counts)), first, np.ones(len(first), np.int64), n)
        # Summed over the tokens of a group, its row of the second matrix is a single number.
        sizes = Rows(np.arange(n + 1), np.zeros(n, np.int64), np.bincount(second, minlength=n), 1)
        found = product(of_text, sizes)
        return sum_by_text(found.values, np.diff(found.starts))


def align(texts: pa.Array, tools: Coders) -> Alignment:
    """Encode the texts with both tokenizers, without special tokens and with a blank before
    each text. Null and empty texts have no tokens, nor has a text whose bytes the tokens of
    either tokenizer do not give back."""
    texts = [t or "" for t in texts.to_pylist()]
    words = [tools.first.encode_to_numpy(f" {t}" if t else "", disallowed_special=()) for t in texts]
    pieces = tools.second.encode(texts, num_threads=1)
    counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (words, pieces)]
    found = [(np.concatenate([*words, np.zeros(0, np.uint32)]).astype(np.int64), counts[0]),
             (np.fromiter(chain.from_iterable(pieces), np.int64, int(counts[1].sum())), counts[1])]
    whole = np.array([t != "" for t in texts], bool)
    lists = []
    for (flat, counts), table in zip(found, (tools.first_bytes, tools.second_bytes)):
        whole &= [data == f" {t}".encode() for data, t in
                  zip(gather(table, flat, counts).to_pylist(), texts)]
        lists.append((flat, counts, table))
    out = []
    for flat, counts, table in lists:
        flat = flat[np.repeat(whole, counts)]
        sizes = pc.binary_length(table).to_numpy()[flat]
        out.append((flat, counts * whole, np.cumsum(sizes, dtype=np.int64)))
    (first, first_counts, first_ends), (second, second_counts, second_ends) = out
    return Alignment(first, second, first_counts, second_counts, first_ends, second_ends,
                     np.intersect1d(first_ends, second_ends, assume_unique=True))


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        at = 0
        for texts in slices(batch.column(1), LOT_BYTES):
            yield batch.column(0).slice(at, len(texts)), texts
            at += len(texts)


def _nested(counts: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """Lists of structs, ``counts`` of them in each."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns.values()],
                                   list(columns)))


def aligned_tokens(documents: DataFrame, rank_file: bytes, piece_model: bytes) -> DataFrame:
    """Tokens and links of every document: ``doc_id``, ``first`` and ``second``.

    Both list the tokens as ``id`` and ``grp``, the number of the token's group. ``links`` has
    a row for each two tokens that overlap: their places ``a`` and ``b`` in the lists and the
    ``bytes`` they share. Documents are aligned as in ``align``; repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast((rank_file, piece_model))

    @tidy
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _lots(batches):
            found = align(texts, coders(*shared.value))
            a, b, size = found.overlaps()
            groups = found.groups()
            columns, begins = [], []
            for tokens, counts, group in zip((found.first, found.second), (
                    found.first_counts, found.second_counts), groups):
                begin = np.cumsum(counts) - counts
                base = np.repeat(np.append(group, 0)[begin], counts)
                columns.append(_nested(counts, id=tokens, grp=group - base))
                begins.append(begin)
            text = np.repeat(np.arange(len(ids)), found.first_counts)[a]
            yield pa.RecordBatch.from_arrays(
                [ids, *columns, _nested(np.bincount(text, minlength=len(ids)), a=a - begins[0][text],
                                        b=b - begins[1][text], bytes=size)],
                ["doc_id", "first", "second", "links"])

    token = "array<struct<id:int,grp:int>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, f"doc_id long, first {token}, second {token}, links array<struct<a:int,b:int,bytes:int>>")


def _listed_groups(found: Alignment, tools: Coders) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2``: ids of the first and of the second tokenizer."""
    first, second = found.groups()
    last = [np.isin(ends, found.cuts, assume_unique=True) for ends in (found.first_ends, found.second_ends)]
    out = np.empty(len(first) + len(second), np.int64)
    out[np.arange(len(first)) + np.searchsorted(second, first)] = 2 * found.first + last[0]
    out[np.arange(len(second)) + np.searchsorted(first, second, side="right")] = 2 * (
        len(tools.first_bytes) + found.second) + last[1]
    return gather(tools.names, out, found.first_counts + found.second_counts)


def alignment_digests(documents: DataFrame, rank_file: bytes, piece_model: bytes) -> DataFrame:
    """What the alignment of every document comes to.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` groups; ``n_links`` overlapping pairs end
    together. Over all documents each such pair of ids has a count: ``count_sum`` adds them up,
    and ``n_best`` says how many of the links are the most frequent of their second id, ties
    included. ``groups_sha256`` is a digest of the groups' ids, empty without tokens, and
    ``n_group_links`` the number of pairs within groups. Repeated rows count each time.
    """
    shared = documents.sparkSession.sparkContext.broadcast((rank_file, piece_model))
    width = coders(rank_file, piece_model).second.get_piece_size()

    @tidy
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = coders(*shared.value)
        for ids, texts in _lots(batches):
            found = align(texts, tools)
            a, b, _ = found.overlaps()
            together = found.first_ends[a] == found.second_ends[b]
            a, b = a[together], b[together]
            text = np.repeat(np.arange(len(ids)), found.first_counts)
            links = np.bincount(text[a], minlength=len(ids))
            at_cuts = text[np.isin(found.first_ends, found.cuts, assume_unique=True)]
            digests = [hashlib.sha256(listed.as_buffer()[:-1]).hexdigest() if n else ""
                       for listed, n in zip(_listed_groups(found, tools), found.first_counts)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found.first_counts), pa.array(found.second_counts),
                 pa.array(np.bincount(at_cuts, minlength=len(ids))), pa.array(links), pa.array(digests),
                 pa.array(found.group_links()), pa.ListArray.from_arrays(
                     np.append(0, np.cumsum(links)).astype(np.int32), found.first[a] * width + found.second[b])],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_group_links", "pairs"])

    rows = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "n_group_links long, pairs array<long>"), "alignment")

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = np.unique(batch.column(0).flatten(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    # One of two tokens that end together is the end of the other, so there are no more
    # different pairs than the tokens of both vocabularies have bytes: every task can hold them.
    counted = rows.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toArrow().sort_by("pair")
    pairs, times = (counted[c].to_numpy().astype(np.int64) for c in ("pair", "n"))
    most = np.zeros(width, np.int64)
    np.maximum.at(most, pairs % width, times)
    table = documents.sparkSession.sparkContext.broadcast((pairs, times, times == most[pairs % width]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]

    @tidy
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = table.value
        for batch in batches:
            links = batch.column(4).to_numpy()
            place = np.searchsorted(pairs, batch.column(7).flatten().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sum_by_text(best[place].astype(np.int64), links)),
                 pa.array(sum_by_text(times[place], links)), *batch.columns[5:7]],
                [*names, "n_best", "count_sum", "groups_sha256", "n_group_links"])

    return rows.mapInArrow(look_up, ", ".join(f"{n} long" for n in names) + (
        ", n_best long, count_sum long, groups_sha256 string, n_group_links long"))
