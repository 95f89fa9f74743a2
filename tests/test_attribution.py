"""Sector effects of an invented portfolio against a universe, with hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest

from alphaweave.operators.attribution import sector_attribution

DAY = dt.date(2026, 6, 1)


def test_effects_add_up_to_the_return_above_the_universe(spark):
    returns = {"AA": 0.2, "BB": 0.0, "CC": -0.1, "DD": 0.5, "EE": 1.0}
    bars = spark.createDataFrame(
        [(t, DAY + dt.timedelta(days=n), p) for t, r in returns.items() for n, p in enumerate([10.0, 3.0, 10 + 10 * r])],
        "ticker string, trade_day date, close_price double")
    dim = spark.createDataFrame(
        [("AA", "X", "I"), ("BB", "X", "I"), ("CC", "Y", "I"), ("DD", None, "J"), ("EE", None, None), ("FF", "Y", "I")],
        "ticker string, sector string, market_index string")
    caps = spark.createDataFrame([("AA", 100), ("BB", 100), ("CC", 200), ("DD", 400), ("EE", None), ("FF", 900)],
                                 "ticker string, market_cap bigint")
    mandates = spark.createDataFrame([(1, "I"), (2, None), (3, "I"), (5, "K")],
                                     "portfolio_id bigint, market_index string")
    held = spark.createDataFrame(
        [(1, "AA", 3, 10.0, "recommendation"), (1, "AA", 3, 10.0, "recommendation"), (1, "DD", 1, 10.0, "recommendation"),
         (1, "CC", 1, None, "recommendation"), (1, "FF", 1, 5.0, "recommendation"), (2, "BB", 1, 5.0, "recommendation"),
         (3, "AA", 1, 5.0, "manual"), (4, "AA", 1, 5.0, "recommendation"), (5, "AA", 1, 5.0, "recommendation")],
        "portfolio_id bigint, ticker string, shares bigint, price double, source string")
    rows = sector_attribution(bars, dim, caps, mandates, held).collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in rows}
    # The universe I returns (0.2 * 100 + 0 * 100 - 0.1 * 200) / 400 = 0; FF has no close.
    assert got[1, "X"] == pytest.approx((0.75, 0.5, 0.2, 0.1, 0.025, 0.075))
    assert got[1, "Y"] == (0.0, 0.5, None, pytest.approx(-0.1), pytest.approx(0.05), 0.0)
    assert got[1, None] == (0.25, 0.0, 0.5, None, 0.0, pytest.approx(0.125))
    assert set(got) == {(1, "X"), (1, "Y"), (1, None), (2, "X"), (2, "Y"), (2, None)}
    for portfolio, excess in ((1, 0.75 * 0.2 + 0.25 * 0.5), (2, 0.0 - 200 / 800)):
        assert sum(v[4] + v[5] for k, v in got.items() if k[0] == portfolio) == pytest.approx(excess)
