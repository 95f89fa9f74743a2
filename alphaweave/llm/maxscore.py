"""Exact top-k search by inner product with MaxScore.

Vectors are documents whose terms are the components. A term adds to a query's score at most
what its largest and smallest value in a shard allow. Terms whose bounds together cannot
lift a vector into the top k are non-essential: the others' postings are traversed first,
and only vectors that can still compete are probed for the rest. Neighbouring shards, and
neighbouring query blocks, form tiles of bounded size. Each pair of tiles is a unit of work that
merges its shards' best per query, so a block is copied once per tile of the other side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaweave.llm.store import stored

SHARD_ROWS = 4096
#: Size of the blocks that travel together; a single longer block travels alone.
TILE_BYTES = 16 << 20
#: Vectors scored in full before any bound is known.
FIRST_ROWS = 256


def quantised(embedding: np.ndarray, scale: int = 256) -> np.ndarray:
    """Components as whole numbers: the floor of ``scale`` times each."""
    return np.floor(embedding * float(scale))


def search_shard(query: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all vectors that can be among the best ``k`` of a shard.

    ``terms`` holds the postings, a row of values for each component; ``low`` and ``high``
    are its bounds. Whole numbers below 2**53 keep all sums exact.
    """
    size = terms.shape[1]
    first = query @ terms[:, :FIRST_ROWS]
    if size <= max(FIRST_ROWS, k) or len(first) < k:
        first = query @ terms
        best = np.partition(first, -k)[-k] if size > k else -np.inf
        at = np.flatnonzero(first >= best)
        return at, first[at]
    least = np.partition(first, -k)[-k]
    most, fewest = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    order = np.argsort(fewest - most, kind="stable")
    # What the terms from each place in the order on can add at most.
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    base = np.append(0, np.cumsum(fewest[order]))
    essential = int(np.argmax(base + rest < least)) if (base + rest < least).any() else len(order)
    essential = max(essential, len(order) // 2)
    used = order[:essential]
    score = query[used] @ terms[used]
    at = np.flatnonzero(score + rest[essential] >= least)
    score = score[at]
    while essential < len(order) and len(at):
        used = order[essential:essential + 8]
        essential += len(used)
        score = score + query[used] @ terms[np.ix_(used, at)]
        able = score + rest[essential] >= least
        at, score = at[able], score[able]
    if len(at) > k:
        able = score >= np.partition(score, -k)[-k]
        at, score = at[able], score[able]
    return at, score


def _blocks(vectors: DataFrame, label: str) -> DataFrame:
    """Vectors packed into blocks of one length each: ``width``, ``block``, ``ids``, ``data``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            nonlocal number
            number += 1
            ids, rows = zip(*held.pop(width))
            data = quantised(np.stack(rows).astype(np.float64))
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([number]),
                 pa.array([np.array(ids, np.int64).tobytes()]), pa.array([data.tobytes()])],
                ["width", "block", "ids", "data"])

        for batch in batches:
            found = batch.column(1)
            flat = found.flatten().to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False)))
            for i, name in enumerate(batch.column(0).to_pylist()):
                row = flat[ends[i]:ends[i + 1]]
                held.setdefault(len(row), []).append((name, row))
                if len(held[len(row)]) == SHARD_ROWS:
                    yield block(len(row))
        for width in list(held):
            yield block(width)

    return stored(vectors.mapInArrow(
        pack, "width int, block long, ids binary, data binary"), label)


def _tiled(blocks: DataFrame) -> DataFrame:
    """Blocks with the number of their tile: neighbours of one length, up to ``TILE_BYTES``."""
    together = F.greatest(F.lit(1), F.floor(F.lit(TILE_BYTES) / (F.col("width") * 8 * SHARD_ROWS)))
    return blocks.withColumn("tile", F.col("block") - F.pmod("block", together))


def _meeting(blocks: DataFrame, others: DataFrame, own: str, other: str) -> DataFrame:
    """Each block once for every tile of the other side that holds vectors of its length."""
    tiles = others.groupBy("width").agg(F.collect_set("tile").alias("tiles"))
    return blocks.join(tiles, "width").select(
        "width", F.col("tile").alias(own), F.explode("tiles").alias(other), "ids", "data")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; components are turned into whole numbers
    first. A query does not find its own id. Vectors that are null, empty, or hold a null or
    non-finite component take no part, nor do rows without id; vectors meet only those of
    their own length. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; a repeated
    query row gives one result.
    """
    def valid(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(
            F.abs(x) < F.lit(float("inf")), F.lit(False)))
        return table.select(F.col("vec_id").cast("long"), F.col("embedding").cast(
            "array<double>")).where("vec_id is not null and size(embedding) > 0").where(finite)

    shards = _tiled(_blocks(valid(vectors), "shards"))
    asked = _tiled(_blocks(valid(queries).dropDuplicates(["vec_id"]), "queries"))

    def search(query_blocks: pa.Table, shard_blocks: pa.Table) -> pa.Table:
        asking, best = [], []
        for width, ids, data in zip(*(query_blocks[c] for c in ("width", "ids", "data"))):
            asking += zip(np.frombuffer(ids.as_buffer(), np.int64),
                          np.frombuffer(data.as_buffer(), np.float64).reshape(-1, width.as_py()))
        for width, ids, data in zip(*(shard_blocks[c] for c in ("width", "ids", "data"))):
            names = np.frombuffer(ids.as_buffer(), np.int64)
            terms = np.ascontiguousarray(
                np.frombuffer(data.as_buffer(), np.float64).reshape(-1, width.as_py()).T)
            low, high = terms.min(axis=1), terms.max(axis=1)
            for i, (name, query) in enumerate(asking):
                # As many more than asked for as the shard has rows of the query's own id.
                own = int(np.count_nonzero(names == name))
                at, score = search_shard(query, terms, low, high, k + own)
                other = names[at] != name
                found, score = names[at[other]], score[other]
                if i < len(best):
                    found, score = np.append(best[i][0], found), np.append(best[i][1], score)
                top = np.lexsort((found, -score))[:k]
                kept = found[top], score[top]
                if i < len(best):
                    best[i] = kept
                else:
                    best.append(kept)
        sizes = [len(found) for found, _ in best]
        return pa.table({
            "query_id": np.repeat(np.array([name for name, _ in asking[:len(best)]], np.int64), sizes),
            "vec_id": np.concatenate([np.empty(0, np.int64), *(found for found, _ in best)]),
            "score": np.concatenate([np.empty(0), *(score for _, score in best)]).astype(np.int64)})

    pair = ["width", "shard_tile", "query_tile"]
    left = _meeting(asked, shards, "query_tile", "shard_tile").groupBy(*pair)
    right = _meeting(shards, asked, "shard_tile", "query_tile").groupBy(*pair)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
