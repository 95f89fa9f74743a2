"""Figures of the trade feed per arrival day, reported as each day arrives.

Spark's state store keeps the standing delivery of every tick by its id, on disk beside the
tasks, and saves only the changes of each batch. A batch therefore costs as much as the ticks
that it brings, however long the feed has run.

The stream reads a folder with one subfolder per arrival day. A day's folder appears there as a
whole, by one rename, and days appear in order, so that no day is split between batches. (Where
a file system renames file by file, wait for a day's files before starting the stream.) A batch
that holds several days, as after a stop, gives each day its own figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alphaweave.functions.days import utc_day
from alphaweave.operators import track
from alphaweave.session import stored
from alphaweave.sources.schemas import PRICE_TICKS_SCHEMA
from alphaweave.sources.tables import conform
from alphaweave.streaming.ticks import read_output

FIGURES_SCHEMA = ("arrival_day date, trade_day date, rows_read bigint, clean_ticks bigint, "
                  "quarantined bigint, epoch bigint")
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Every batch opens and saves each partition of the state, so there are no more than the ticks need.
TICKS_PER_PARTITION = 4_000_000


def state_partitions(spark: SparkSession, deliveries: int) -> int:
    """Partitions of the state for a feed of about so many deliveries, at most the session's."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(most, -(-deliveries // TICKS_PER_PARTITION)))


def _folder(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def split_by_arrival(feed: DataFrame, path: str) -> list[str]:
    """Write a feed as one folder per arrival day and return the folders in order of the days.

    A day takes as many files as its size needs. Rows without an arrival time belong to no day.
    """
    (feed.where("ingested_at is not null").withColumn("arrival_day", utc_day("ingested_at"))
     .hint("rebalance", "arrival_day").write.partitionBy("arrival_day").parquet(path))
    place, files = _folder(feed.sparkSession, path)
    return sorted(f.getPath().toString() for f in files.listStatus(place) if f.isDirectory())


def hand_over(spark: SparkSession, day_folder: str, source: str) -> None:
    """Move the folder of one day into the folder that the stream reads."""
    day, files = _folder(spark, day_folder)
    target, _ = _folder(spark, source)
    files.mkdirs(target)
    if not files.rename(day, _folder(spark, f"{source}/{day.getName()}")[0]):
        raise OSError(f"cannot move {day_folder} to {source}")


def _entries(ticks: DataFrame) -> DataFrame:
    """Each delivery twice: under its tick, and under its arrival day to count the rows read."""
    day = utc_day("ingested_at")
    return ticks.withColumn("key", F.explode(F.array(
        F.struct(F.col("tick_id"), F.lit(None).cast("date").alias("day")),
        F.struct(F.lit(None).cast("bigint").alias("tick_id"), day.alias("day")))))


def batch_figures(standing: DataFrame, known: DataFrame) -> DataFrame:
    """Figures per arrival and trade day from the state entries that one batch has touched.

    ``known`` has each ticker once. A tick that first arrived on an earlier day is only a repeat
    here: its day has no ``rows_read`` in this batch, so :func:`day_figures` leaves it out.
    """
    ticks = standing.select(
        "key", "deliveries", F.coalesce("key.day", utc_day("r.ingested_at")).alias("arrival_day"),
        F.when(F.col("key.day").isNull(), utc_day("r.ts")).alias("trade_day"),
        F.col("r.ticker").alias("ticker"), F.col("r.price").alias("price"))
    names = known.select(F.col("ticker").alias("_known"))
    is_tick = F.col("key.day").isNull()
    valid = F.col("_known").isNotNull() & F.coalesce(F.col("price") > 0, F.lit(False))
    return (ticks.join(names, F.col("ticker") == F.col("_known"), "left")
            .groupBy("arrival_day", "trade_day").agg(
        F.sum(F.when(~is_tick, F.col("deliveries"))).alias("rows_read"),
        F.count_if(is_tick & valid).alias("clean_ticks"),
        F.count_if(is_tick & ~valid).alias("quarantined")))


def start_arrival_stream(spark: SparkSession, source: str, out: str, dim: DataFrame,
                         available_now: bool = False, partitions: int | None = None):
    """Start or resume the stream from ``source``; its figures are read by :func:`day_figures`.

    ``partitions`` of the state are by default the session's; a resumed stream keeps those it has.
    Each batch writes its own folder, so a batch repeated after a failure replaces its figures.
    """
    session = spark.newSession()
    for key, value in STATE_CONF.items():
        session.conf.set(key, value)
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    if partitions:
        session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    place, files = _folder(spark, source)
    files.mkdirs(place)
    # The planner sees the size of a written table, so it need not sort each batch for a small one.
    known = stored(dim.select("ticker").distinct(), "tickers")
    feed = session.readStream.schema(PRICE_TICKS_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
    row = F.struct("ticker", "ts", "price", "ingested_at")
    standing = _entries(conform(feed, "price_ticks", check=False)).groupBy("key").agg(
        F.min_by(row, track.delivery_order()).alias("r"), F.count(F.lit(1)).alias("deliveries"))

    def report(batch: DataFrame, epoch: int) -> None:
        batch_figures(batch, known).coalesce(1).write.mode("overwrite").parquet(
            f"{out}/figures/epoch={int(epoch)}")

    writer = (standing.writeStream.outputMode("update").foreachBatch(report)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def day_figures(spark: SparkSession, out: str) -> DataFrame:
    """One row per arrival day: rows read, clean and invalid ticks, repeats, and revised days.

    A trade day is revised when it gets clean ticks after an earlier arrival day brought some.
    """
    read = F.max("rows_read").over(Window.partitionBy("epoch", "arrival_day"))
    parts = read_output(spark, f"{out}/figures", FIGURES_SCHEMA).withColumn("_read", read).where(
        "_read is not null")
    clean = F.col("clean_ticks") > 0
    first = F.min(F.when(clean, F.col("arrival_day"))).over(Window.partitionBy("trade_day"))
    totals = parts.withColumn("_first", first).groupBy("arrival_day").agg(
        F.sum("rows_read").alias("rows_read"), F.sum("clean_ticks").alias("clean_ticks"),
        F.sum("quarantined").alias("quarantined"),
        F.count_if(clean & (F.col("_first") < F.col("arrival_day"))).alias("days_revised"))
    return totals.select(
        "arrival_day", "rows_read", "clean_ticks", "quarantined",
        (F.col("rows_read") - F.col("clean_ticks") - F.col("quarantined")).alias("repeats_dropped"),
        "days_revised")
