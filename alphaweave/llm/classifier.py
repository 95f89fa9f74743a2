"""Text classification by supervised subword embeddings.

Every hashed word, word pair and character n-gram has a learned vector. A document is the
mean of its vectors, a softmax over it gives the class, and both are trained together by
stochastic gradient descent on a bounded sample of labelled rows. Scoring needs only each
feature's product with the output layer, so a document costs one table look-up per feature
and every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.pieces import tidy
from alphaweave.llm.words import Words, looked_up, mix, paired, words_of

#: Labelled rows to train on at most; a larger sample changes held-out accuracy little.
SAMPLE_ROWS = 2000
BUCKET_BITS = 17
DIMENSIONS = 16
EPOCHS = 5
RATE = 0.5
GRAMS = (4,)


class TextModel(NamedTuple):
    classes: list
    weights: np.ndarray  #: by feature bucket and class
    bias: np.ndarray     #: by class


def _buckets(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets of some texts: (buckets, where each text begins) for each feature kind."""
    shift = np.uint64(64 - BUCKET_BITS)
    ends = np.append(0, np.cumsum(words.counts))
    # A pair is known by the difference of its hashes: any word repeated at once looks alike.
    before = np.concatenate([np.zeros(min(1, len(words.hash)), np.uint64), words.hash[:-1]])
    pairs = mix((words.hash - before) * np.uint64(3) + np.uint64(1))
    out = [((words.hash >> shift).astype(np.int32), ends), ((pairs >> shift).astype(np.int32), ends)]
    data = np.concatenate([words.data, np.zeros(max(GRAMS), np.uint8)])
    n = len(words.data)
    gram = np.zeros(n, np.uint32)
    for k in range(max(GRAMS)):
        gram *= np.uint32(0x01000193)
        gram += data[k:n + k]
        gram += np.uint32(1)
        if k + 1 in GRAMS:
            spread = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            out.append(((spread >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), words.text_ends))
    return out


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text and the share of its features in each."""
    for batch in batches:
        at = 0
        for words in words_of(batch.column(1), lower=False):
            kinds = _buckets(words)
            for i in range(len(words.counts)):
                all_of = np.concatenate([b[e[i]:e[i + 1]] for b, e in kinds])
                found, times = np.unique(all_of, return_counts=True)
                share = (times / max(len(all_of), 1)).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at + i, 1), pa.array([found.tobytes()]),
                     pa.array([share.tobytes()])], ["label", "buckets", "shares"])
            at += len(words.counts)


def train(bags: list[tuple[int, np.ndarray, np.ndarray]], classes: int,
          seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights by bucket and class, and bias, from (class, buckets, shares) of each text."""
    random = np.random.default_rng(seed)
    vectors = ((random.random((1 << BUCKET_BITS, DIMENSIONS)) - 0.5) / DIMENSIONS).astype(np.float32)
    output = np.zeros((DIMENSIONS, classes), np.float32)
    bias = np.zeros(classes, np.float32)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(bags)):
            label, buckets, shares = bags[i]
            rate = RATE * (1 - done / steps)
            done += 1
            own = vectors[buckets]
            hidden = shares @ own
            odds = hidden @ output + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= 0.02 * rate * error
            # Step by share over the largest share, so that long texts teach as much as short.
            vectors[buckets] = own - np.outer(shares * (rate / max(shares.max(initial=0), 1e-9)), back)
    return vectors @ output, bias


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> TextModel:
    """Train on ``labelled`` (``label``, ``text``), which the caller has bounded.

    Null labels are left out, and so is what lies beyond ``sample_rows`` rows.
    """
    rows = labelled.where("label is not null").select("label", "text")
    kind = rows.schema["label"].dataType.simpleString()
    bags = rows.mapInArrow(_bags, f"label {kind}, buckets binary, shares binary").limit(
        sample_rows).toArrow()
    # In a fixed order, whichever task came first.
    order = pc.sort_indices(bags, [("label", "ascending"), ("buckets", "ascending")]).to_pylist()
    labels = bags["label"].to_pylist()
    classes = sorted(set(labels))
    place = {c: i for i, c in enumerate(classes)}
    held = [(place[labels[i]], np.frombuffer(bags["buckets"][i].as_buffer(), np.int32),
             np.frombuffer(bags["shares"][i].as_buffer(), np.float32)) for i in order]
    return TextModel(classes, *train(held, len(classes)))


def sample_labelled(labels: DataFrame, documents: DataFrame, rows: int = SAMPLE_ROWS,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """``label``, ``text`` and the columns ``extra`` of at most ``rows`` labelled documents, spread by a hash.

    ``labels`` has ``doc_id`` and ``label``. Only the bounded sample meets the documents.
    """
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text", *extra).join(F.broadcast(picked), "doc_id").select(
        "label", "text", *extra)


def score(documents: DataFrame, model: TextModel, text: str = "text") -> DataFrame:
    """Add ``probabilities`` (by class, in the model's order) and ``n_words`` to every row.

    A null or empty text has no features and gets the classes' base rates.
    """
    place = documents.columns.index(text)
    keep = [i for i in range(len(documents.columns)) if i != place]

    @tidy
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.classes)
        by_class = paired(model.weights)
        for batch in batches:
            at = 0
            for words in words_of(batch.column(place), lower=False):
                n = len(words.counts)
                odds, features = np.zeros((n, width)), np.zeros(n)
                for buckets, ends in _buckets(words):
                    features += np.diff(ends)
                    odds += looked_up(by_class, buckets, ends)[:, :width]
                odds = odds / np.maximum(features, 1)[:, None] + model.bias
                odds = np.exp(odds - odds.max(axis=1, keepdims=True))
                odds /= odds.sum(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(at, n) for i in keep],
                     pa.FixedSizeListArray.from_arrays(pa.array(odds.ravel()), width).cast(
                         pa.list_(pa.float64())), pa.array(words.counts.astype(np.int64))],
                    [*[batch.schema.names[i] for i in keep], "probabilities", "n_words"])
                at += n

    schema = ", ".join(f"`{documents.schema[i].name}` {documents.schema[i].dataType.simpleString()}"
                       for i in keep)
    return documents.mapInArrow(predict, f"{schema}, probabilities array<double>, n_words long")
