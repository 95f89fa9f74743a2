"""Severity of toxic language by cumulative-link ordinal regression.

A document's words are sparse features of one linear score, which all grades share; ordered
thresholds cut the score into grades, so evidence for one grade also speaks for its
neighbours. The weights are sparse too: a word counts only if it earns its weight over the
labelled rows, so long texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alphaweave.llm.words import Words, words_of

BUCKET_BITS = 22
#: Labelled rows to train on at most.
SAMPLE_ROWS = 10_000
#: Pull of a weight towards zero while words are chosen, over the root of the labelled rows
#: (as chance correlations shrink), and while the chosen words get their weights.
CHOOSE, REFINE = 0.5, 1e-4
#: A word must occur in this many labelled rows to get a weight.
LEAST_ROWS = 5
CHOOSE_STEPS, REFINE_STEPS = 60, 1000
LEAST_GAP = 0.2


class SeverityModel(NamedTuple):
    buckets: np.ndarray     #: word buckets with a weight, ascending
    weights: np.ndarray
    thresholds: np.ndarray  #: ascending; grade k lies between thresholds k - 1 and k


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word buckets by text, as (text, bucket) pairs in order."""
    keys = np.repeat(np.arange(len(words.counts), dtype=np.uint64) << np.uint64(BUCKET_BITS),
                     words.counts) | (words.hash >> np.uint64(64 - BUCKET_BITS))
    keys = np.unique(keys)
    return (keys >> np.uint64(BUCKET_BITS)).astype(np.int64), \
        (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int,
                penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the sparse 0/1 matrix with ones at (rows, columns).

    Maximises the likelihood of ``grades`` (0 to the highest) less the penalty, by
    accelerated proximal gradient steps.
    """
    n, top = len(grades), int(grades.max(initial=0))
    seen = np.bincount(columns, minlength=width)
    often = seen[columns] >= LEAST_ROWS
    rows, columns = rows[often], columns[often]
    # Words of every second row say little about a grade and would only slow the descent.
    value = np.log(n / np.maximum(seen, 1)) * (seen >= LEAST_ROWS)
    entries = value[columns]

    def times(w):
        return np.bincount(rows, entries * w[columns], n)

    def back(r):
        return np.bincount(columns, entries * r[rows], width)

    probe = np.ones(width)
    for _ in range(20):
        probe = back(times(probe))
        size = np.linalg.norm(probe)
        probe /= max(size, 1e-12)
    step = 4 * n / max(size, 1e-12)
    share = np.array([(grades > k).mean() for k in range(top)])
    cuts = -np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1))
    w = ahead = np.zeros(width)
    pace = 1.0
    for _ in range(steps):
        score = times(ahead)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        below, above = (_logistic(edges[grades + k] - score) for k in (0, 1))
        new = ahead + step / n * back(above + below - 1)
        # No word takes severity away: harmless words do not excuse the others.
        new = np.maximum(new - step * penalty, 0)
        inside = np.maximum(above - below, 1e-3)
        slope = np.zeros(top + 2)
        np.add.at(slope, grades + 1, above * (1 - above) / inside)
        np.add.at(slope, grades, -below * (1 - below) / inside)
        cuts = cuts + np.clip(slope[1:-1] / (n * share * (1 - share) + 1), -0.2, 0.2)
        # Thresholds keep their order and a least distance.
        apart = LEAST_GAP * np.arange(top)
        cuts = np.maximum.accumulate(cuts - apart) + apart
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / following * (new - w)
        w, pace = new, following
    return w * value, cuts


def fit_sparse(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray,
               width: int) -> tuple[np.ndarray, np.ndarray]:
    """Choose the words that tell grades apart, then weigh these alone with little penalty."""
    chosen = fit_ordinal(rows, columns, grades, width,
                         CHOOSE / np.sqrt(max(len(grades), 1)), CHOOSE_STEPS)[0] != 0
    kept = chosen[columns]
    return fit_ordinal(rows[kept], columns[kept], grades, width, REFINE, REFINE_STEPS)


def grades_of(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, width: int,
              levels: int) -> np.ndarray:
    """Severity grades for labels that only say toxic or not.

    A clean row has grade 0. Toxic rows are ranked by how many distinct words they have that
    are at least ten times as frequent in toxic rows as in clean ones, and cut into ``levels``
    grades of about as many rows each.
    """
    bad = np.bincount(columns, toxic[rows], width)
    clean = np.bincount(columns, minlength=width) - bad
    share = (bad / max(toxic.sum(), 1)) / ((clean + 0.5) / max(len(toxic) - toxic.sum(), 1))
    marked = (share >= 10) & (bad >= LEAST_ROWS)
    count = np.bincount(rows, marked[columns], len(toxic)).astype(np.int64)
    own = count[toxic > 0]
    edges = np.unique(np.quantile(own, np.arange(1, levels) / levels)) if len(own) else own
    grade = np.searchsorted(edges, count, side="left") + 1
    # Ties can leave a grade without rows: the ones above move down.
    used = np.unique(grade[toxic > 0])
    return np.where(toxic > 0, np.searchsorted(used, grade) + 1, 0)


def fit(labelled: DataFrame, levels: int = 3) -> SeverityModel:
    """Train on ``labelled`` (``label``: 0 or 1, ``text``), which the caller has bounded.

    Without toxic rows to learn from, the model gives every text severity and grade 0.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in words_of(batch.column(1)):
                n = len(words.counts)
                row, bucket = _distinct(words)
                cuts = np.searchsorted(row, np.arange(n + 1)).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.BinaryArray.from_buffers(
                        pa.binary(), n, [None, pa.py_buffer(cuts.astype(np.int32)),
                                         pa.py_buffer(bucket.astype(np.uint32).tobytes())])],
                    ["label", "buckets"])
                at += n

    found = labelled.where("label is not null").selectExpr("cast(label as long) label", "text")
    found = found.mapInArrow(features, "label long, buckets binary").toArrow().sort_by(
        [("label", "ascending"), ("buckets", "ascending")])
    toxic = found["label"].to_numpy().astype(np.int64)
    if not toxic.any():
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    each = [np.frombuffer(x.as_buffer(), np.uint32) for x in found["buckets"]]
    rows = np.repeat(np.arange(len(each)), [len(x) for x in each])
    buckets, columns = np.unique(np.concatenate([*each, np.zeros(0, np.uint32)]), return_inverse=True)
    grades = grades_of(rows, columns, toxic, len(buckets), levels)
    weights, cuts = fit_sparse(rows, columns, grades, len(buckets))
    used = np.flatnonzero(weights)
    return SeverityModel(buckets[used].astype(np.int64), weights[used], cuts)


def severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity``, the likeliest ``grade`` and ``toxic`` of every row.

    ``toxic`` says that a grade above 0 is likelier than not. A null or empty text has the
    severity that the thresholds alone give.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[model.buckets] = model.weights
        for batch in batches:
            at = 0
            for words in words_of(batch.column(1)):
                n = len(words.counts)
                # Few words have a weight; only these are made distinct by text.
                bucket = (words.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
                hit = np.flatnonzero(table[bucket])
                owner = np.searchsorted(np.cumsum(words.counts), hit, side="right")
                pairs = np.unique((owner << BUCKET_BITS) | bucket[hit])
                score = np.bincount(pairs >> BUCKET_BITS,
                                    table[pairs & ((1 << BUCKET_BITS) - 1)], n)
                over = _logistic(score[:, None] - model.thresholds[None, :])
                edges = np.hstack([np.ones((n, 1)), over, np.zeros((n, 1))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(over.sum(axis=1)),
                     pa.array((edges[:, :-1] - edges[:, 1:]).argmax(axis=1).astype(np.int32)),
                     pa.array(edges[:, 1] > 0.5)], ["doc_id", "severity", "grade", "toxic"])
                at += n

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        predict, "doc_id long, severity double, grade int, toxic boolean")
