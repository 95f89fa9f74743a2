"""Mix documents to target domain weights by soft membership.

A classifier learned from a labelled table gives every document a probability for each
domain. Each document then gets a rate, how often to take it, so that the expected tokens of
the domains meet their targets. The rates solve a nonnegative least-squares problem by
projected gradient steps: a step needs only the domains' present totals, a sum over all
documents, so no rate is stored between steps. A document can replay its own from the steps
so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaweave.llm import classifier
from alphaweave.llm.keysets import marked
from alphaweave.llm.store import row_key, spare_name, stored

#: Stop once a step lowers the squared distance by less than this share of its first value.
LEAST_GAIN = 1e-4
#: Squared distance, per token, at which the targets count as met.
LEAST_GAP = 1e-8


def _matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    flat = batch.column(batch.schema.get_field_index(name)).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(-1, width)


def _rates(shares: np.ndarray, least: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    rate = np.maximum(least, 1.0)
    for step in steps:
        rate = np.maximum(least, rate - shares @ step)
    return rate


def domain_rates(documents: DataFrame, domains: list[str], targets: dict[str, float],
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rate`` to ``documents``, which hold ``tokens`` and ``shares`` (the probability of
    each of ``domains``) and must be a stored table, as it is read once per step.

    The domains' expected tokens, the sums of rate, tokens and share, come as close to the
    ``targets`` as rates of 0 or more allow. Targets are weights; domains without one get none,
    and those no document can belong to leave their weight to the others. The total stays as
    it is, but if domains are named in ``keep``, it grows until none of them has to shrink,
    and documents that most likely belong to them have a rate of at least 1. Domains of
    ``keep`` without a target have their present share of the total, the others the rest.
    """
    width = len(domains)
    kept = np.array([d in keep for d in domains])

    def least_rates(shares: np.ndarray) -> np.ndarray:
        return (shares @ kept > 0.5).astype(float)

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens by domain, and the joint shares of documents above their bound."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((width + 1, width))
            for batch in batches:
                shares = _matrix(batch, "shares", width)
                tokens = batch.column(0).to_numpy(zero_copy_only=False).astype(float)
                least = least_rates(shares)
                rate = _rates(shares, least, steps)
                out[0] += (rate * tokens) @ shares
                free = tokens * ((rate > least) | (not steps))
                out[1:] += (shares * free[:, None]).T @ shares
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(out.size)), pa.array(out.ravel())], ["place", "value"])

        found = np.zeros((width + 1) * width)
        for place, value in documents.select("tokens", "shares").mapInArrow(
                add, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
            found[place] = value
        found = found.reshape(width + 1, width)
        return found[0], found[1:]

    steps: list[np.ndarray] = []
    now, gram = totals(steps)
    weight = np.array([targets.get(d, 0.0) for d in domains]) * (now > 0)
    weight = weight / weight.sum() if weight.sum() > 0 else weight
    total = now.sum()
    present = np.where(kept & [d not in targets for d in domains], now / max(total, 1), 0)
    weight = weight * (1 - present.sum()) + present
    for share, tokens in zip(weight[kept], now[kept]):
        total = max(total, tokens / share) if share > 0 else total
    # Measured by the inverse of the documents' joint shares, a full step never overshoots.
    # Documents at their bound no longer move, so a step by the others' shares alone gets
    # further; it is taken back where it overshoots.
    inverse = moving = np.linalg.pinv(gram, rcond=1e-9, hermitian=True)
    gap = now - weight * total
    first = last = gap @ inverse @ gap
    while last > LEAST_GAP * total:
        for step in (moving @ gap, inverse @ gap):
            now, gram = totals([*steps, step])
            distance = (now - weight * total) @ inverse @ (now - weight * total)
            if distance < last:
                break
        if last - distance <= LEAST_GAIN * first:
            break
        steps.append(step)
        gap, last = now - weight * total, distance
        moving = np.linalg.pinv(gram, rcond=1e-6, hermitian=True)

    place = documents.columns.index("shares")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = batch.column(place).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(_rates(shares, least_rates(shares), steps))],
                [*batch.schema.names, "rate"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(rate, f"{schema}, rate double")


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float],
        keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Rate of every document, and the domains in the order of its ``shares``.

    ``labelled`` (``label``, ``text``) is a bounded sample with the domain of each text. The
    result has ``doc_id``, ``tokens`` (words), ``shares``, ``rate`` and ``copies``: how often
    to take the document, the rate rounded up or down by a hash so that sums are kept; and
    ``row_key`` for ``resampled``. Empty texts have no tokens and a rate like others of their
    shares.
    """
    model = classifier.fit(labelled)
    rows = documents.select(F.col("doc_id").cast("long"), "text",
                            row_key().alias("row_key"))
    if not model.classes:
        return rows.select("doc_id", F.lit(0).cast("long").alias("tokens"),
                           F.array().cast("array<double>").alias("shares"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"), "row_key"), []
    scored = stored(classifier.score(rows, model).withColumnsRenamed(
        {"probabilities": "shares", "n_words": "tokens"}), "domain-shares")
    rated = domain_rates(scored, model.classes, targets, keep)
    chance = F.pmod("row_key", F.lit(1 << 20)) / F.lit(1 << 20)
    return rated.select("doc_id", "tokens", "shares", "rate", F.floor(
        F.col("rate") + chance + 1e-9).cast("int").alias("copies"), "row_key"), model.classes


def resampled(documents: DataFrame, mixture: DataFrame) -> DataFrame:
    """Repeat or drop the rows of ``documents`` as the ``copies`` of their ``mixture`` say."""
    own = [F.col(f"`{c}`") for c in documents.columns]
    key, copies = spare_name(documents, "row_key"), spare_name(documents, "copies")
    changed = stored(mixture.where("copies <> 1").select(
        F.col("row_key").alias(key), F.col("copies").alias(copies)).dropDuplicates([key]), "copies")
    # Most rows are taken once: only the others take part in the join.
    rows, may_change = marked(documents.select(*own, row_key().alias(key)), key, changed.select(key))
    times = F.coalesce(copies, F.lit(1))
    return rows.where(~F.col(may_change)).select(*own).union(
        rows.where(may_change).join(changed, key, "left").where(times > 0).select(
            *own, F.explode(F.sequence(F.lit(1), times)).alias(copies)).select(*own))
