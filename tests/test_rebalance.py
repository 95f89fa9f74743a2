"""Orders from invented holdings to a new plan at their present value."""

from __future__ import annotations

import datetime as dt

import pytest

from alphaweave.operators import rebalance, screen
from alphaweave.plans import jobs
from alphaweave.session import scratch_path
from tests import fixtures as fx

RUN = dt.datetime(2026, 12, 1, 9, tzinfo=dt.timezone.utc)
HELD = ("portfolio_id long, ticker string, shares long, price double, target_weight double, "
        "leftover_cash double, source string, as_of_date timestamp")


def lot(portfolio, ticker, shares, cash, source="recommendation"):
    return portfolio, ticker, shares, 9.0, 0.1, cash, source, RUN


# BRINE costs 32 and FLARE 33 today; GUSTO has no price. One row is repeated, one bought by hand,
# and the rows of portfolio 1 disagree about its cash. Portfolio 2 is worth nothing, 3 has no mandate.
LOTS = [lot(1, "BRINE", 100, 50.0), lot(1, "BRINE", 100, 50.0), lot(1, "FLARE", 10, 60.0),
        lot(1, "FLARE", 5, 60.0), lot(1, "GUSTO", 7, None), lot(1, "TORCH", 9, 60.0, "manual"),
        lot(2, "GUSTO", 3, None), lot(3, "BRINE", 1, 5.0)]


@pytest.fixture(scope="module")
def holdings(spark):
    return spark.createDataFrame(LOTS, HELD)


def test_value_of_what_is_held(spark, holdings):
    held = rebalance.held_shares(holdings, fx.snapshot(spark))
    assert sorted(map(tuple, held.select("portfolio_id", "ticker", "held_shares", "price").collect())) == [
        (1, "BRINE", 100, 32.0), (1, "FLARE", 15, 33.0), (3, "BRINE", 1, 32.0)]
    assert sorted(map(tuple, rebalance.present_value(holdings, held).collect())) == [
        (1, 60.0, 60 + 3200 + 495.0), (2, 0.0, 0.0), (3, 5.0, 37.0)]


def test_orders_lead_from_the_holdings_to_the_new_plan(spark, holdings):
    inputs, out = scratch_path(spark, "rebalance-inputs"), scratch_path(spark, "rebalance-test")
    mandates = fx.mandates(spark, [(n, 1.0, 10, 0.0, 0.5, 0.2, 0.4, 0.02) for n in (1, 2, 4)])
    for name, table in {"fact_security_snapshot": fx.snapshot(spark), "portfolio_mandates": mandates,
                        "fact_return_covariance": fx.covariance(spark), "portfolio_holdings": holdings}.items():
        table.write.parquet(f"{inputs}/{name}.parquet")
    scored = screen.value_scores(screen.security_master(fx.dim_security(spark), fx.snapshot(spark)))
    result = jobs.rebalance_job(spark, inputs, out, RUN, screen.mandate_shortlists(scored, mandates))
    rows = spark.read.parquet(result.tables["orders"]).collect()
    assert {r.portfolio_id for r in rows} == {1}
    by_name = {r.ticker: r for r in rows}
    assert len(by_name) == len(rows) and not {"GUSTO"} & set(by_name)
    assert by_name["BRINE"].held_shares == 100 and by_name["FLARE"].held_shares == 15
    assert all(r.order_shares == r.new_shares - r.held_shares for r in rows)
    # No name may take more than a fifth of the present value of 3755, so most of BRINE is sold.
    assert all(r.new_shares * r.price <= 0.2 * 3755 + r.price for r in rows)
    assert rows[0].cash_after >= 0
    assert rows[0].cash_before - sum(r.order_shares * r.price for r in rows) == pytest.approx(rows[0].cash_after)
