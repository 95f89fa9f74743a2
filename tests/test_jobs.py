"""Jobs on bad and changing input: reports, empty plans, failed steps, same-day reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alphaweave.operators import contracts
from alphaweave.plans import jobs, queries
from alphaweave.session import scratch_path
from alphaweave.sources.tables import conform
from tests import fixtures as fx

RUN = dt.datetime(2026, 12, 1, 9, tzinfo=dt.timezone.utc)
CAPS = (0.5, 0.2, 0.4, 0.02)  # correlation threshold, position cap, sector cap, risk-free rate


def _inputs(spark, mandates):
    path = scratch_path(spark, "job-inputs")
    empty = conform(spark.createDataFrame([], "portfolio_id long, ticker string, shares long, "
                                              "price double, target_weight double, leftover_cash "
                                              "double, source string, as_of_date timestamp"),
                    "portfolio_holdings")
    for name, table in {"dim_security": fx.dim_security(spark),
                        "fact_security_snapshot": fx.snapshot(spark),
                        "fact_return_covariance": fx.covariance(spark),
                        "portfolio_mandates": fx.mandates(spark, mandates),
                        "portfolio_holdings": empty}.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("column", ["correlation", "ticker_a", "covariance_annual"])
def test_report_counts_a_missing_column(spark, column):
    report = contracts.gold_contract_report(
        fx.dim_security(spark), fx.snapshot(spark).drop("ticker"),
        fx.covariance(spark).drop(column)).collect()
    got = {(r["table_name"], r["check"]): r["violations"] for r in report}
    assert len(report) == 10
    assert got["fact_return_covariance", "missing_columns"] == 1
    assert got["fact_security_snapshot", "missing_columns"] == 1


def test_run_prices_its_own_plan_and_a_rerun_replaces_the_day(spark):
    # The second mandate's budget buys no share of any name.
    inputs = _inputs(spark, [(1, 5000.0, 10, 0.0, *CAPS), (2, 1.0, 10, 0.0, *CAPS)])
    out = scratch_path(spark, "job-outputs")
    for hour in (0, 3):
        log = jobs.orchestrated_run(spark, inputs, out, RUN + dt.timedelta(hours=hour)).collect()
        assert [r["step"] for r in log] == ["contract_gate", "value_screen", "diversification_graph",
                                            "optimizer", "actuals_refresh"]
        assert "'securities_read': 10" in log[1]["detail"]
    plan = jobs.read_plan(spark, f"{out}/portfolio_recommendation", RUN)
    actuals = spark.read.parquet(f"{out}/portfolio_actuals")
    assert {r[0] for r in plan.select("portfolio_id").collect()} == {1}
    assert actuals.count() == plan.count() > 0
    assert actuals.select("as_of_date").distinct().count() == 1


def test_no_feasible_mandate_gives_an_empty_plan(spark):
    inputs, out = _inputs(spark, [(2, 1.0, 10, 0.0, *CAPS)]), scratch_path(spark, "job-outputs")
    jobs.orchestrated_run(spark, inputs, out, RUN)
    assert jobs.read_plan(spark, f"{out}/portfolio_recommendation").count() == 0


# One name returns more than the second mandate's risk-free rate, but no mix that its caps allow does.
HARD_TO_MEET = [(1, 5000.0, 10, 0.0, *CAPS), (2, 5000.0, 10, 0.0, 0.5, 0.2, 0.4, 0.125)]


def test_a_mandate_that_caps_hold_below_the_risk_free_rate_gets_its_orders(spark):
    inputs, out = _inputs(spark, HARD_TO_MEET), scratch_path(spark, "job-outputs")
    result = jobs.optimizer_job(spark, inputs, out, RUN, queries.scored_candidates(spark, inputs))
    money = jobs.read_plan(spark, result.tables["recommendation"], RUN).groupBy("portfolio_id").agg(
        F.sum("dollar_amount") + F.max("leftover_cash"))
    assert result.counts == {"ok": 2}
    assert dict(map(tuple, money.collect())) == {1: pytest.approx(5000), 2: pytest.approx(5000)}


def test_a_failed_step_ends_the_run(spark):
    inputs = _inputs(spark, [(1, 5000.0, 10, 0.0, *CAPS)])
    dim = fx.dim_security(spark)
    dim.union(dim.where(F.col("ticker") == "BRINE")).write.mode("overwrite").parquet(
        f"{inputs}/dim_security.parquet")
    with pytest.raises(jobs.RunFailed, match="contract_gate"):
        jobs.orchestrated_run(spark, inputs, scratch_path(spark, "job-outputs"), RUN)


def test_mandate_graphs_are_written_at_each_threshold(spark):
    names = spark.createDataFrame(
        [(1, "AA"), (1, "BB"), (1, "CC"), (2, "AA"), (2, "BB"), (3, "CC")],
        "portfolio_id bigint, ticker string")
    cov = spark.createDataFrame(
        [("BB", "AA", 0.7, 0.1, 0.1, 250), ("AA", "CC", -0.6, 0.1, 0.1, 250), ("BB", "CC", 0.2, 0.1, 0.1, 250)],
        "ticker_a string, ticker_b string, correlation double, covariance_daily double, "
        "covariance_annual double, common_trading_days bigint")
    mandates = spark.createDataFrame([(1, None), (2, 0.8), (3, 0.1)],
                                     "portfolio_id bigint, correlation_threshold double")
    tables = jobs.write_mandate_graphs(names, cov, mandates, scratch_path(spark, "graphs-test"))
    edges = spark.read.parquet(tables["edges"]).select("portfolio_id", "ticker_a", "ticker_b")
    assert sorted(map(tuple, edges.collect())) == [(1, "AA", "BB"), (1, "AA", "CC")]
    metrics = spark.read.parquet(tables["metrics"])
    degrees = {(r["portfolio_id"], r["ticker"]): r["degree_centrality"] for r in metrics.collect()}
    assert degrees == {(1, "AA"): 1.0, (1, "BB"): 0.5, (1, "CC"): 0.5,
                       (2, "AA"): 0.0, (2, "BB"): 0.0, (3, "CC"): 1.0}
