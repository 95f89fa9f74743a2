"""License statements in texts, found by diagonal voting.

Short runs of words of every document are looked up among those of known license texts. Each
find is a vote for a diagonal: the document's place less the template's. A quoted license
puts its votes on one diagonal, or on neighbouring ones where words were added or left out.
These are merged into a span, which counts if its words really follow the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaweave.llm.pieces import tidy
from alphaweave.llm.store import row_key, stored
from alphaweave.llm.words import Words, mix, words_of

#: Words of a run: templates of fewer words than the long run are looked up by short ones.
SHORT, LONG = 2, 5
#: Share of a template's words that must follow each other in the text, with gaps allowed.
LEAST_SHARE = 0.8
#: A diagonal is a neighbour within this share of the template's words.
SLACK = 0.1


class Template(NamedTuple):
    label: str
    text: str
    #: Whether the words must stand in the text exactly, and their places are counted.
    phrase: bool = False


#: Phrases that name a license, wherever they stand.
PHRASES = [
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
]
#: Other names, and the statements by which the licenses are usually granted.
STATEMENTS = [
    Template("agpl", "affero general public license"),
    Template("lgpl", "lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("cc-by", "licensed under cc by"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    Template("apache", """you may not use this file except in compliance with the License. You may
        obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless
        required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS"""),
    Template("gpl", """This program is free software: you can redistribute it and/or modify it
        under the terms of the GNU General Public License as published by the Free Software
        Foundation"""),
    Template("bsd", """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met"""),
]


def _words(texts: pa.Array) -> Iterator[Words]:
    """Words of letters, digits and all characters outside ASCII; only A to Z are lowered."""
    return words_of(pc.ascii_lower(texts.cast(pa.string())), lower=False)


def runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and their number by text."""
    n = max(len(words.hash) - width + 1, 0)
    made = np.full(n, width, np.uint64)
    for k in range(width):
        made = mix(made * np.uint64(0x9E3779B97F4A7C15) + words.hash[k:k + n])
    sizes = np.maximum(words.counts - width + 1, 0)
    begins = np.cumsum(words.counts) - words.counts
    step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return made[np.repeat(begins, sizes) + step].view(np.int64), sizes


@tidy
def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for words in _words(batch.column(1)):
            keys = batch.column(0).slice(at, len(words.counts))
            at += len(keys)
            for width in (SHORT, LONG):
                made, sizes = runs(words, width)
                yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(sizes)).astype(np.int32), made)], ["key", "runs"])


def common_words(text: list[int], template: list[int]) -> int:
    """Length of the longest common subsequence, by one big number with a bit per word."""
    where: dict[int, int] = {}
    for i, word in enumerate(template):
        where[word] = where.get(word, 0) | 1 << i
    full = free = (1 << len(template)) - 1
    for word in text:
        hit = free & where.get(word, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(template) - free.bit_count()


def license_labels(documents: DataFrame, phrases: list[Template] = PHRASES,
                   statements: list[Template] = STATEMENTS) -> DataFrame:
    """License labels of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (the first and last of these places, counted in words; null without any),
    ``base_labels`` (of the phrases), ``labels`` (of phrases and statements; both distinct,
    sorted and joined by commas) and ``score``: the largest share of a template's words that
    the text has in order. A null text counts as empty: it has no words, labels or score.
    Repeated rows each have their own result. ``phrases`` and ``statements`` are lists of
    templates, short enough for every task to hold.
    """
    spark = documents.sparkSession
    templates = [*(t._replace(phrase=True) for t in phrases), *statements]
    found = list(_words(pa.array([t.text for t in templates])))
    rows, wanted = [], []
    for words in found:
        ends = np.cumsum(words.counts)
        for end, count in zip(ends, words.counts):
            width = SHORT if count < LONG else LONG
            own = Words(words.data, words.text_ends, words.begin, words.end,
                        words.hash[end - count:end], np.array([count]), words.total)
            rows += [(int(run), len(wanted), place, width, int(SLACK * count))
                     for place, run in enumerate(runs(own, width)[0])]
            wanted.append(own.hash.tolist())
    places = spark.createDataFrame(rows, "run long, template int, place int, width int, slack int")

    docs = documents.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"),
                            F.col("doc_id").cast("long"))
    votes = docs.select("key", "text").mapInArrow(_all_runs, "key long, runs array<long>").select(
        "key", F.posexplode("runs").alias("at", "run")).join(F.broadcast(places), "run")
    diagonals = votes.withColumn("diagonal", F.col("at") - F.col("place")).groupBy(
        "key", "template", "slack", "diagonal").agg(
        F.min("at").alias("first"), F.max(F.col("at") + F.col("width")).alias("end"))
    each = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(each) > F.col("slack")
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("apart").over(each)).groupBy("key", "template", "span").agg(
        F.min("first").alias("first"), F.max("end").alias("end"))
    spans = stored(spans.groupBy("key").agg(F.sort_array(F.collect_list(
        F.struct("template", "first", "end"))).alias("spans")), "license-spans")

    @tidy
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in _words(batch.column(1)):
                n = len(words.counts)
                ids, spans = batch.column(0).slice(at, n), batch.column(2).slice(at, n)
                at += n
                ends = np.cumsum(words.counts)
                out = [{"doc_id": i, "n_words": int(count), "n_base": 0, "base_labels": "",
                        "labels": "", "score": 0.0}
                       for i, count in zip(ids.to_pylist(), words.counts)]
                for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
                    text = words.hash[ends[i] - words.counts[i]:ends[i]]
                    out[i] |= _judged(text, spans[int(i)].as_py())
                yield pa.RecordBatch.from_pylist(out, schema)

    def _judged(text: np.ndarray, spans: list[dict]) -> dict:
        base, labels, starts, best = set(), set(), [], 0.0
        for span in spans:
            template, want = templates[span["template"]], wanted[span["template"]]
            # The words before the first vote and after the last may belong to it too.
            margin = 0 if template.phrase else len(want) // 5
            part = text[max(span["first"] - margin, 0):span["end"] + margin].tolist()
            if template.phrase:
                if part != want:
                    continue
                base.add(template.label)
                starts.append(span["first"])
            share = common_words(part, want) / len(want)
            best = max(best, share)
            if share >= (LEAST_SHARE if len(want) >= LONG else 1):
                labels.add(template.label)
        return {"n_base": len(starts), "first_word": min(starts, default=None),
                "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(labels)), "score": best}

    schema = pa.schema([(name, pa.int64()) for name in (
        "doc_id", "n_words", "n_base", "first_word", "last_word")] + [
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])
    return docs.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        verify, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                "base_labels string, labels string, score double")
