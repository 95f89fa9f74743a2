"""Ranking helpers that stay distributed when one group is very large.

Spark cannot split a window partition, so a plain ``row_number`` over a group
that holds a third of the rows runs in one task.  ``top_k_per_group`` first
keeps the best ``k`` rows of each (group, salt) bucket, so the final window
only sees ``k`` rows per bucket.  ``dense_sequence`` numbers rows 0, 1, 2, ...
in a global order without funnelling them through one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaweave.session import checkpoint_root

SALT_BUCKETS = 16


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                    k, rank_col: str = "rank", salt_cols: Sequence[str] | None = None,
                    buckets: int = SALT_BUCKETS) -> DataFrame:
    """Best ``k`` rows per group in ``order_cols`` order, numbered 1..k.

    ``k`` is an int or the name of a column that is constant within a group.
    ``salt_cols`` (defaults to all order columns) spread a hot group over
    ``buckets`` tasks for the first pass; the result is exact because every
    row of the true top k is in the top k of its own bucket.
    """
    order = _as_cols(order_cols)
    limit = F.lit(k) if isinstance(k, int) else F.col(k)
    salt_src = _as_cols(salt_cols) if salt_cols else order
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(buckets)))
    first = (salted
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
             .where(F.col("_r") <= limit)
             .drop("_r", "_salt"))
    return (first
            .withColumn(rank_col, F.row_number().over(
                Window.partitionBy(*group_cols).orderBy(*order)))
            .where(F.col(rank_col) <= limit))


def value_positions(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Where each distinct number stands in the order of its group.

    Returns ``keys``, ``value``, ``n`` (rows that hold it), ``before`` (rows of the group with a
    smaller one) and ``total`` (rows of the group). Null values take no part.

    No task holds a group: a group is cut into ranges of values by a step function of the
    value, equal values are counted before they are shuffled, and only the sizes of the
    ranges are added up by group.
    """
    step = (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 1024)).cast("bigint")
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, step.alias("_range"), value).agg(
        F.count(F.lit(1)).alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    sizes = counted.groupBy(*keys, "_range").agg(F.sum("n").alias("_size"))
    group = Window.partitionBy(*keys)
    sizes = sizes.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_of"),
        F.coalesce(F.sum("_size").over(group.orderBy("_range").rowsBetween(*earlier)), F.lit(0))
        .alias("_before"), F.sum("_size").over(group).alias("total"))
    within = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(*earlier)
    same = F.col("_range") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return counted.withColumn("_inside", F.coalesce(F.sum("n").over(within), F.lit(0))).join(
        sizes, same).select(*keys, value, "n", (F.col("_before") + F.col("_inside")).alias("before"),
                            "total")


def dense_sequence(df: DataFrame, order_cols: Sequence, id_col: str,
                   partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order_cols`` order (all ascending keys).

    Rows are range-partitioned on the order, counted per partition (a tiny
    table brought to the driver), and numbered inside each partition plus
    the count of all earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _as_cols(order_cols)
    checkpoint_root(spark)
    # Materialised once so the partition ids used for the offsets and for the
    # numbering are the same rows even if a stage is recomputed.
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = running
        running += row["count"]
    if not offsets:
        return df.withColumn(id_col, F.lit(None).cast("bigint")).limit(0)
    offset_col = F.lit(0)
    for pid, off in offsets.items():
        offset_col = F.when(F.col("_pid") == pid, F.lit(off)).otherwise(offset_col)
    within = F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1
    return ranged.withColumn(id_col, (within + offset_col).cast("bigint")).drop("_pid")
