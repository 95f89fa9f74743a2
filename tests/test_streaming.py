"""The tick stream gives the batch answer whatever the micro-batches, and survives restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile


from alphaweave.operators import track
from alphaweave.sources.tables import conform

UTC = dt.timezone.utc
SCHEMA = ("tick_id bigint, ticker string, ts timestamp, price double, size bigint, "
          "venue string, ingested_at timestamp")


def _made_up_ticks(n: int = 400, seed: int = 3):
    """Invented trades: repeats, late arrivals, bad prices and unknown tickers."""
    rng = random.Random(seed)
    names = ["AAA", "BBB", "CCC", "aaa", "", None]
    rows = []
    start = dt.datetime(2026, 6, 1, 13, 0, tzinfo=UTC)
    for tick in range(n):
        ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        ticker = rng.choices(names, weights=[60, 20, 10, 3, 2, 2])[0]
        price = rng.choice([round(rng.uniform(5, 50), 2)] * 20 + [None, 0.0, -1.0])
        delay = dt.timedelta(seconds=rng.choice([1, 5, 30, 7200, 86400 * 2]))
        rows.append((tick, ticker, ts, price, rng.randint(1, 500), "X", ts + delay))
        if rng.random() < 0.1:
            rows.append((tick, ticker, ts, price, rows[-1][4], "X",
                         ts + delay + dt.timedelta(hours=rng.randint(1, 30))))
    rng.shuffle(rows)
    return rows


def _write_parts(spark, rows, folder, parts):
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i}"))
    return folder


def _flatten(spark, folder, staging):
    # one parquet file per micro-batch, all in one folder the stream reads
    for sub in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, sub)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(folder, sub, f), os.path.join(staging, f"{sub}.parquet"))


def _dim(spark):
    return conform(spark.createDataFrame(
        [(t, t, "S", "I", "US", "USD", "X", "IDX") for t in ["AAA", "BBB", "CCC"]],
        "ticker string, company_name string, sector string, industry string, country string, "
        "currency string, exchange string, market_index string"), "dim_security")


def _batch_answer(spark, rows):
    df = conform(spark.createDataFrame(rows, SCHEMA), "price_ticks")
    resolved = track.resolve_ticks(df, _dim(spark))
    return (sorted(tuple(r) for r in track.valid_ticks(resolved).collect()),
            sorted(tuple(r) for r in track.quarantined_ticks(resolved).collect()),
            sorted(tuple(r) for r in track.daily_bars(track.valid_ticks(resolved)).collect()))


def test_daily_bars_order_trades_by_time_then_id_without_a_sort(spark):
    noon = dt.datetime(2026, 6, 1, 12, tzinfo=UTC)
    # Invented trades: three at one instant.
    rows = [(-5, 3.0, noon), (7, 4.0, noon), (2 ** 40, 2.0, noon), (1, 9.0, noon - dt.timedelta(seconds=1))]
    trades = spark.createDataFrame(rows, "tick_id bigint, price double, ts timestamp").selectExpr(
        "*", "'AAA' AS ticker", "DATE'2026-06-01' AS trade_day", "10L AS size")
    bars = track.daily_bars(trades)
    assert bars.select("open_price", "high_price", "low_price", "close_price", "ticks", "volume").first() == (
        9.0, 9.0, 2.0, 2.0, 4, 40)
    assert track.daily_bars(trades.where("price < 9")).first()["open_price"] == 3.0
    assert "Sort" not in bars._jdf.queryExecution().executedPlan().toString()
