"""Language identification by fusing text, markup, address and host evidence.

The posterior of a language is the product of four pieces of evidence: how likely the text's
letters are under it, the language its markup declares, the suffix of its address, and how
common the language is on its host. The last three are learned from the corpus itself by
grouped aggregation over the languages that the texts alone suggest, and smoothed: a host
leans on its registered domain, a domain on the whole corpus, so a host with few pages says
little. Texts are read once for scores; what is joined afterwards are short rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.pieces import slices
from alphaweave.llm.store import stored
from alphaweave.llm.words import looked_up, paired

#: Slots of the letter-triple counts of one language.
SLOTS = 1 << 13
#: A document counts as this many independent letters at most, so that evidence from outside
#: the text keeps a voice even for long texts.
MOST_LETTERS = 400
#: Pseudo-counts with which a host leans on its domain and a domain on the corpus.
PRIOR_WEIGHT = 20.0


class LetterModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  #: by slot and language


def _letters(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all letter triples in runs of texts (0: holds no letter), and text bounds."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    plain = np.ones(256, bool)
    plain[128:] = plain[ord("a"):ord("z") + 1] = False
    lower[plain[lower]] = 0
    lower = lower.tobytes()
    for part in slices(pc.fill_null(texts.cast(pa.string()), "")):
        part = pa.concat_arrays([part])
        offsets = np.frombuffer(part.buffers()[1], np.int32)[part.offset:][:len(part) + 1]
        data = memoryview(part.buffers()[2] or b"")[offsets[0]:offsets[-1]]
        codes = np.frombuffer(bytes(data).translate(lower) + bytes(2), np.uint8)
        slot = codes[:-2].astype(np.uint32)
        for after in (codes[1:-1], codes[2:]):
            slot <<= np.uint32(8)
            slot |= after
        slot *= np.uint32(2654435769)
        slot >>= np.uint32(33 - SLOTS.bit_length())
        slot *= codes[1:-1] != 0
        yield slot, offsets.astype(np.int64) - offsets[0]


def fit_letters(documents: DataFrame) -> LetterModel:
    """Letter-triple frequencies of each ``language`` over every text of ``documents``.

    One document is enough for a language, however large the table: the texts of a language
    that is left out could only be taken for another. Rows without language are left out.
    """
    languages = sorted(r.language for r in documents.where("language is not null").select(
        "language").distinct().collect())
    place = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages) + 1) * SLOTS, np.int64)
        for batch in batches:
            named = np.array([place.get(x, len(languages)) for x in batch.column(0).to_pylist()])
            at = 0
            for slot, bounds in _letters(batch.column(1)):
                own = named[at:at + len(bounds) - 1]
                at += len(own)
                found += np.bincount(np.repeat(own * SLOTS, np.diff(bounds)) + slot,
                                     minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["slot", "n"])

    counts = np.zeros((len(languages) + 1) * SLOTS)
    for slot, n in documents.select("language", "text").mapInArrow(
            count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    counts = counts.reshape(-1, SLOTS)[:-1]
    counts[:, 0] = 0
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    table = np.log(share).T.astype(np.float32)
    table[0] = 0
    return LetterModel(languages, table)


def _scored(model: LetterModel):
    """Log likelihood of each text by language, scaled to at most MOST_LETTERS letters."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.languages)
        # The last column counts the letters: only the first slot has none.
        table = paired(np.column_stack([model.log_likelihood, np.arange(SLOTS) > 0]))
        for batch in batches:
            at = 0
            for slot, bounds in _letters(batch.column(0)):
                n = len(bounds) - 1
                sums = looked_up(table, slot, bounds)
                sums, letters = sums[:, :width], sums[:, width]
                # Neighbouring triples share letters: three count as one piece of evidence.
                sums *= (np.minimum(1, MOST_LETTERS / np.maximum(letters, 1)) / 3)[:, None]
                sums -= sums.max(axis=1, keepdims=True)
                rest = [batch.column(i).slice(at, n) for i in range(1, batch.num_columns)]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(letters.astype(np.int64)), pa.FixedSizeListArray.from_arrays(
                        pa.array(sums.ravel()), width).cast(pa.list_(pa.float64()))],
                    [*batch.schema.names[1:], "n_letters", "text_score"])
                at += n

    return score


def _counted(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows by ``keys``: how many are best in each language (a map), and in any."""
    known = F.col("best").isNotNull()
    return rows.groupBy(*keys, "best").agg(F.count("*").alias("n")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(known, F.struct("best", "n")))).alias("counts"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("total"))


def _smoothed(parent: Column, weight: float = PRIOR_WEIGHT) -> Column:
    """Shares of the languages by ``counts`` and ``total``, leaning on those of ``parent``."""
    return F.transform(parent, lambda p, i: (
        F.coalesce(F.try_element_at("counts", i), F.lit(0)) + weight * p) / (
        F.col("total") + weight))


def _fused(names: list[str], corpus: np.ndarray, declared: np.ndarray):
    """Most probable language from the evidence in the last five columns of each row."""
    def shares(column: pa.Array) -> np.ndarray:
        out = np.tile(corpus, (len(column), 1))
        found = column.is_valid().to_numpy(zero_copy_only=False)
        out[found] = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(names))
        return out

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, text, stated, by_suffix, by_host = batch.columns[-5:]
            # The suffix speaks by how it differs from the corpus; the host sets the prior.
            score = (shares(text) + declared[stated.to_numpy(zero_copy_only=False)]
                     + np.log(shares(by_suffix) / corpus) + np.log(shares(by_host)))
            odds = np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
            accepted = (letters.to_numpy(zero_copy_only=False) > 0) & (odds < 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-5], pa.array(names, pa.string()).take(
                    pa.array(score.argmax(axis=1))), pa.array(1 / odds), pa.array(accepted)],
                [*batch.schema.names[:-5], "language", "probability", "accepted"])

    return fuse


def identify(documents: DataFrame, model: LetterModel, keys: list[str]) -> DataFrame:
    """Language of each row of ``documents`` (text, declared, suffix, host, domain, and the
    columns ``keys``, which are kept).

    Adds ``language``, its ``probability`` and ``accepted``: whether the row has letters and
    one language holds over half of the probability. Null evidence says nothing: a row
    without text is judged by the rest and not accepted. Repeated rows count each time. A model
    without languages names none and accepts no row.
    """
    names = model.languages
    if not names:
        return documents.select(*keys, F.lit(None).cast("string").alias("language"),
                                F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    known = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)])
    context = ["declared", "suffix", "host", "domain"]
    kept = documents.select("text", *keys, *context)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])
    rows = stored(kept.mapInArrow(
        _scored(model), f"{schema}, n_letters long, text_score array<double>"), "language-scores")
    best = F.when(F.col("n_letters") > 0, F.array_position(
        "text_score", F.array_max("text_score")) - 1).cast("int")
    rows = rows.withColumn("best", best).withColumn(
        "declared", F.lower(F.substring_index("declared", "-", 1))).withColumn(
        "declared", F.when(F.col("declared").isNotNull(),
                           F.coalesce(F.try_element_at(known, "declared"), F.lit(len(names)))))

    whole = {r.best: r["count"] for r in rows.where("best is not null").groupBy("best").count().collect()}
    whole = np.array([whole.get(i, 0) for i in range(len(names))])
    shares = (whole + 1) / (whole.sum() + len(names))
    corpus = F.array(*map(F.lit, shares.tolist()))

    # How often each language goes with a declared one; the last row is for none declared.
    declared = np.full((len(names) + 2, len(names)), 0.5)
    for r in rows.where("declared is not null and best is not null").groupBy(
            "declared", "best").count().collect():
        declared[r.declared, r.best] += r["count"]
    declared = np.log(declared / (whole + 0.5 * (len(names) + 1)))
    declared[-1] = 0

    suffixes = _counted(rows.where("suffix is not null"), "suffix").select(
        F.col("suffix").alias("on_suffix"), _smoothed(corpus).alias("by_suffix"))
    on_host = rows.where("host is not null")
    above = _counted(on_host, "domain").select(
        F.col("domain").alias("above"), _smoothed(corpus).alias("by_domain"))
    hosts = _counted(on_host, "host", "domain").join(
        above, F.col("domain").eqNullSafe(F.col("above"))).select(
        F.col("host").alias("on_host"), F.col("domain").alias("of"),
        _smoothed(F.col("by_domain")).alias("by_host"))

    joined = rows.join(suffixes, F.col("suffix") == F.col("on_suffix"), "left").join(
        hosts, (F.col("host") == F.col("on_host")) & F.col("domain").eqNullSafe(F.col("of")), "left")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    return joined.select(
        *keys, "n_letters", "text_score", F.coalesce("declared", F.lit(len(names) + 1)),
        "by_suffix", "by_host").mapInArrow(
        _fused(names, shares, declared),
        f"{kept}, language string, probability double, accepted boolean")


def with_address(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, ``declared``, ``suffix``, ``host`` and ``domain`` of web pages.

    ``text`` is the page without scripts, styles, comments and tags; ``declared`` is the
    language of the ``html`` tag. The domain is the last two parts of the host's name.
    """
    host = F.lower(F.nullif(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1),
                            F.lit("")))
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return pages.withColumns({
        "text": F.regexp_replace(html, hidden, " "),
        "declared": F.nullif(F.regexp_extract(
            html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1), F.lit("")),
        "host": host, "suffix": F.substring_index(host, ".", -1),
        "domain": F.substring_index(host, ".", -2)})
