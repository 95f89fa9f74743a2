"""The track record over many runs, on invented positions with hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alphaweave.operators import track

UTC = dt.timezone.utc
HELD = ("portfolio_id long, ticker string, shares long, price double, target_weight double, "
        "leftover_cash double, source string, as_of_date timestamp")


def at(day, hour=20):
    return dt.datetime(2026, 6, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def holdings(spark):
    rows = [(1, "AA", 10, 5.0, 0.5, 50.0, "recommendation", at(1)),
            (1, "BB", 2, 25.0, 0.5, 50.0, "recommendation", at(1)),
            (2, "AA", 4, 0.0, 1.0, 0.0, "recommendation", at(3)),
            (2, "CC", 4, 1.0, 1.0, 0.0, "manual", at(1))]
    return spark.createDataFrame(rows + rows[:1], HELD)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, "delivered_at timestamp, ticker string, pe_ratio_ttm double, eps_ttm double")


def _values(rows, *columns):
    return sorted(tuple(r[c] for c in columns) for r in rows.collect())


def test_last_run_of_a_day_counts(spark, holdings):
    runs = deliveries(spark, [
        (at(2, 18), "AA", 6.0, 1.0), (at(2, 18), "BB", 30.0, 1.0),
        (at(2, 20), "AA", 9.0, 1.0), (at(2, 20), "AA", 8.0, 1.0),
        (at(3), "AA", 4.0, -1.0), (at(3), "BB", 10.0, 2.0)])
    rows = track.reprice_runs(holdings, runs)
    # On the first day BB is missing from the last delivery, on the second AA has no price.
    day2, day3 = at(2, 20).replace(tzinfo=None), at(3).replace(tzinfo=None)
    got = {(r.portfolio_id, r.ticker, r.as_of_date): (r.latest_price, r.weight, r.unrealized_return)
           for r in rows.collect()}
    assert got == {
        (1, "AA", day2): (8.0, 80 / 130, pytest.approx(0.6)), (1, "BB", day2): (None, None, None),
        (1, "AA", day3): (None, None, None), (1, "BB", day3): (20.0, 40 / 90, pytest.approx(-0.2)),
        (2, "AA", day3): (None, None, None)}
    assert track.reprice_runs(holdings, runs.limit(0)).count() == 0


def test_trades_before_the_first_day_mark_it(spark, holdings):
    ticks = spark.createDataFrame([(1, "AA", at(1), 7.0), (2, "AA", at(2), 8.0), (3, "BB", at(5), 40.0)],
                                  "tick_id long, ticker string, ts timestamp, price double").withColumn(
        "trade_day", F.to_date("ts"))
    got = track.portfolio_value_by_day(holdings, ticks, dt.date(2026, 6, 4), dt.date(2026, 6, 5))
    assert _values(got.where("portfolio_id = 1"), "day", "invested_value", "marked") == [
        (dt.date(2026, 6, 4), 130.0, 1), (dt.date(2026, 6, 5), 160.0, 2)]


def test_outcome_of_a_known_path(spark, holdings):
    values = spark.createDataFrame(
        [(1, dt.date(2026, 6, d), v) for d, v in [(1, 100.0), (2, 120.0), (3, 1.0), (4, 90.0), (5, None), (8, 99.0)]],
        "portfolio_id long, day date, total_value double")
    # Nothing was traded on the third.
    days = spark.createDataFrame([(dt.date(2026, 6, d),) for d in (1, 2, 4, 5, 8)], "trade_day date")
    snapshot = spark.createDataFrame([("AA", 0.1), ("BB", 0.3)], "ticker string, annualised_return double")
    cov = spark.createDataFrame(
        [("AA", "AA", 0.04), ("BB", "BB", 0.16), ("AA", "BB", 0.02)],
        "ticker_a string, ticker_b string, covariance_annual double").withColumns(
        {c: F.lit(1.0) for c in ("correlation", "covariance_daily", "common_trading_days")})
    row = track.portfolio_outcome(values, days, holdings, snapshot, cov).first()
    assert (row.trade_days, row.start_value, row.end_value) == (4, 100.0, 99.0)
    assert row.period_return == pytest.approx(-0.01) and row.max_drawdown == pytest.approx(-0.25)
    changes = [0.2, -0.25, 0.1]
    mean = sum(changes) / 3
    assert row.realized_volatility == pytest.approx((sum((c - mean) ** 2 for c in changes) / 2 * 252) ** 0.5)
    assert row.planned_return == pytest.approx(0.2)
    assert row.planned_volatility == pytest.approx((0.25 * 0.04 + 0.25 * 0.16 + 0.5 * 0.02) ** 0.5)
