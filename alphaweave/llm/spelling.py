"""Group spelling variants: words that differ by one letter from a far more frequent one.

Every single-letter edit of every word is probed against Bloom filters of the vocabulary, one
filter per word length, so that an edit only meets words of its own length. Only edits that a
filter lets through are written out and joined with the vocabulary, which removes the
filters' mistakes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.pieces import tidy
from alphaweave.llm.store import stored
from alphaweave.llm.words import mix

LEAST_LETTERS, LEAST_TIMES = 7, 2
#: A variant's form is at least this many times as frequent.
FORM_RATIO = 10
#: Bits of filter per word, and blocks of 64 bits that all filters of one pass may take.
BITS, PASS_BLOCKS = 24, 1 << 23
#: Edits that a task probes at a time.
LOT_EDITS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters (A to Z lowered) and how often they occur.

    Words of fewer than 7 letters or that occur once are left out; null texts have none.
    """
    letters = F.lit(r"[A-Za-zÀ-ÿ]{%d,}+" % LEAST_LETTERS)
    runs = documents.select(F.explode(F.regexp_extract_all("text", letters, F.lit(0))).alias("run"))
    return runs.groupBy(lowered(F.col("run")).alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= LEAST_TIMES)


def lowered(text: Column) -> Column:
    """Only A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def _terms(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to its word's hash; an edit changes a term or two."""
    return mix(place.astype(np.uint64) * _STEP + letter.astype(np.uint64) + np.uint64(1))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Five bits of a block."""
    out = np.zeros(hashes.shape, np.uint64)
    for k in range(5):
        out |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return out


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of the same length, and their letters as code points."""
    texts = words.to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        letters = np.frombuffer("".join(texts[i] for i in at).encode("utf-32-le"), np.uint32)
        yield at, letters.reshape(len(at), size)


def _filters(words: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """The filter of each length in ``blocks``, of as many blocks."""
    @tidy
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, letters in _by_length(batch.column(0)):
                size = letters.shape[1]
                hashes = mix(_terms(np.arange(size), letters).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), size, np.int32)),
                     pa.array(_block(hashes, blocks[size])), pa.array(_bits(hashes).view(np.int64))],
                    ["length", "block", "bits"])

    filled = words.where(F.length("word").isin(list(blocks))).select("word").mapInArrow(
        fill, "length int, block long, bits long").groupBy("length", "block").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (filled[c].to_numpy() for c in ("length", "block", "bits"))
    out = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    for size, table in out.items():
        own = length == size
        table[block[own]] = bits[own].view(np.uint64)
    return out


def _edits(letters: np.ndarray, alphabet: np.ndarray,
           filters: dict[int, np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """Edits of words of one length that the filters let through: word, place and new letter
    (0: deleted). A pair of words comes up once, from the longer or, by letter, smaller one."""
    size = letters.shape[1]
    own = _terms(np.arange(size), letters)
    total = own.sum(axis=1, dtype=np.uint64)

    def known(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
        hashes = mix(sums)
        bits = _bits(hashes)
        return table[_block(hashes, len(table))] & bits == bits

    if size - 1 in filters and len(filters[size - 1]):
        # Without a letter, those after it move up; of equal neighbours the first is deleted.
        moved = np.zeros_like(own)
        moved[:, :-1] = _terms(np.arange(size - 1), letters[:, 1:])
        before = np.cumsum(own, axis=1, dtype=np.uint64) - own
        after = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        hit = known(filters[size - 1], before + after)
        hit[:, 1:] &= letters[:, 1:] != letters[:, :-1]
        for i, place in zip(*np.nonzero(hit)):
            yield int(i), int(place), 0
    if size in filters:
        for place in range(size):
            new = _terms(np.array([place]), alphabet)
            hit = known(filters[size], (total - own[:, place])[:, None] + new[None, :])
            hit &= alphabet[None, :] > letters[:, place][:, None]
            for i, k in zip(*np.nonzero(hit)):
                yield int(i), place, int(alphabet[k])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; a stored table without repeats) that differ by
    one inserted, deleted or replaced letter: ``word``, ``n``, ``near`` and ``near_n``, each pair
    in both directions."""
    sizes = {r.size: r.times for r in words.groupBy(F.length("word").alias("size")).agg(
        F.count("*").alias("times")).collect()}
    alphabet = np.array(sorted(ord(r.letter) for r in words.select(F.explode(F.array_distinct(
        F.split("word", ""))).alias("letter")).where("letter <> ''").distinct().collect()), np.uint32)
    # A pass takes as many lengths as its filters have room for.
    passes: list[dict[int, int]] = []
    for size in sorted(sizes):
        blocks = min(-(-sizes[size] * BITS // 64), PASS_BLOCKS)
        if not passes or sum(passes[-1].values()) + blocks > PASS_BLOCKS:
            passes.append({})
        passes[-1][size] = blocks

    found = None
    for blocks in passes:
        shared = words.sparkSession.sparkContext.broadcast(_filters(words, blocks))

        @tidy
        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(0).to_pylist()
                for at, letters in _by_length(batch.column(0)):
                    lot = max(LOT_EDITS // (len(alphabet) + letters.shape[1]), 1)
                    for begin in range(0, len(at), lot):
                        source, edited = [], []
                        for i, place, new in _edits(letters[begin:begin + lot], alphabet, shared.value):
                            word = texts[at[begin + i]]
                            source.append(at[begin + i])
                            edited.append(word[:place] + (chr(new) if new else "") + word[place + 1:])
                        yield pa.RecordBatch.from_arrays(
                            [*(c.take(pa.array(source, pa.int64())) for c in batch.columns),
                             pa.array(edited, pa.string())], ["word", "n", "near"])

        lengths = [*blocks, *(size + 1 for size in blocks)]
        edits = words.where(F.length("word").isin(lengths)).select("word", "n").mapInArrow(
            probe, "word string, n long, near string")
        found = edits if found is None else found.union(edits)
    if found is None:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    exact = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = stored(found.join(exact, "near").select("word", "n", "near", "near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of ``words`` (``word``, ``n``, without repeats).

    Words are near if they differ by one letter. A word's ``form`` is its most frequent near
    word (of equals the first in order), if that is at least 10 times as frequent, else null;
    ``form_n`` is how often it occurs, ``n_near`` the number of near words, and ``root`` the last
    of the forms that follow from one another, or the word itself.
    """
    words = stored(words.select("word", F.col("n").cast("long")), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    taken = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    rows = stored(words.join(best, "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, -F.col("best.rank")).alias(
            "form_n")), "forms")

    roots, moved = rows.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        # Each step doubles the length of the chains that are followed.
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots, moved = steps.select("word", "root"), bool(steps.where("further is not null").take(1))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
