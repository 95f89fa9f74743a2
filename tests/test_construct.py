"""Portfolio construction: solver optima, feasibility, allocation, laws."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaweave.operators import construct
from alphaweave.operators.contracts import PortfolioDefect
from alphaweave.plans import queries as q
from tests import fixtures as fx


def _fixture_problem(spark, cap, sector_cap):
    dim, snap, cov = fx.dim_security(spark), fx.snapshot(spark), fx.covariance(spark)
    mandates = fx.mandates(spark, [(1, 1000.0, 10, 0.0, 0.5, cap, sector_cap, 0.02)])
    # every name is a candidate, priced so that it is affordable
    cands = (snap.select("ticker", "annualised_return")
             .join(dim.select("ticker", "sector"), "ticker")
             .select(F.lit(1).cast("bigint").alias("portfolio_id"), "ticker", "sector",
                     "annualised_return", F.lit(10.0).alias("price"),
                     F.lit(cap * 1000).alias("cap"), F.lit(1.0).alias("value_score")))
    return cands, cov, mandates


def _best_step(slope, sectors, cap, sector_cap):
    """Portfolio that gains most along ``slope`` under the caps: the steepest names first."""
    out, room, left = np.zeros(len(slope)), {}, 1.0
    for i in np.argsort(-slope):
        free = room.setdefault(sectors[i], sector_cap)
        out[i] = min(cap, free, left)
        room[sectors[i]] -= out[i]
        left -= out[i]
    return out


@pytest.mark.parametrize("cap,sector_cap", [(0.15, 0.40), (0.20, 0.40), (0.30, 0.50)])
def test_no_feasible_step_improves_the_optimum(spark, cap, sector_cap):
    cands, cov, mandates = _fixture_problem(spark, cap, sector_cap)
    got = {r["ticker"]: r["weight"] for r in
           construct.optimal_weights(cands, cov, mandates).collect()}
    names = list(fx.NAMES)
    w = np.array([got.get(t, 0.0) for t in names])
    gain = np.array([fx.NAMES[t][5] for t in names])
    c = np.array([[fx.VARIANCE * fx.correlation(a, b) for b in names] for a in names])
    assert w.sum() == pytest.approx(1, abs=1e-4) and w.max() <= cap + 1e-4
    risk = np.sqrt(w @ c @ w)
    slope = gain / risk - (w @ gain - 0.02) / risk ** 3 * (c @ w)
    # The ratio rises towards its best point, so a flat best step proves the optimum.
    best = _best_step(slope, [fx.SECTOR_OF[t] for t in names], cap, sector_cap)
    assert slope @ (best - w) < 1e-3


def test_default_sector_cap_is_infeasible(spark):
    cands, cov, mandates = _fixture_problem(spark, 0.10, 0.25)
    status = construct.mandate_feasibility(cands, cov, mandates).first()
    assert status["status"] == "infeasible"
    assert status["max_investable"] == pytest.approx(0.75)
    assert construct.optimal_weights(cands, cov, mandates).count() == 0


def test_too_few_and_missing_covariance(spark):
    cands, cov, mandates = _fixture_problem(spark, 0.10, 0.40)
    one = cands.where(F.col("ticker") == "BRINE")
    assert construct.mandate_feasibility(one, cov, mandates).first()["status"] == \
        "too_few_candidates"
    partial = cov.where((F.col("ticker_a") != "BRINE") | (F.col("ticker_b") != "BRINE"))
    st = construct.mandate_feasibility(cands, partial, mandates).first()
    assert st["status"] == "missing_covariance" and st["missing_pairs"] == 1


def _alloc_input(spark, rows, budget=1000.0):
    df = spark.createDataFrame(rows, "ticker string, target_weight double, price double")
    df = df.withColumn("portfolio_id", F.lit(1).cast("bigint"))
    params = spark.createDataFrame([(1, budget)], "portfolio_id bigint, budget double")
    return construct.floor_allocation(df, params)


def test_floor_and_top_up_on_known_input(spark):
    floor = _alloc_input(spark, [("BRINE", 0.45, 17.0), ("AMPER", 0.35, 20.0),
                                ("CLAYS", 0.2, 13.0)])
    got = {r["ticker"]: (r["shares"], r["leftover_cash"]) for r in floor.collect()}
    assert {t: s for t, (s, _) in got.items()} == {"BRINE": 26, "AMPER": 17, "CLAYS": 15}
    assert got["BRINE"][1] == pytest.approx(23.0)
    orders = {r["ticker"]: r for r in construct.share_allocation(floor).collect()}
    assert {t: r["shares"] for t, r in orders.items()} == {"BRINE": 26, "AMPER": 18, "CLAYS": 15}
    assert orders["BRINE"]["leftover_cash"] == pytest.approx(3.0)
    assert orders["AMPER"]["target_weight"] == pytest.approx(0.35)


def test_missing_price_raises(spark):
    floor = _alloc_input(spark, [("BRINE", 0.5, 17.0), ("AMPER", 0.5, None)])
    with pytest.raises(PortfolioDefect):
        construct.share_allocation(floor)


def test_affordability_is_inclusive(spark):
    df = spark.createDataFrame([("BRINE", 17.0), ("AMPER", 99.5), ("TORCH", 100.5), ("X", 100.0),
                                ("Y", None)], "ticker string, price double")
    kept = construct.within_cap(df.withColumn("cap", F.lit(0.10 * 1000)))
    assert {r["ticker"] for r in kept.collect()} == {"BRINE", "AMPER", "X"}


def _brute_top_up(targets, prices, shares, budget):
    shares = list(shares)
    while True:
        invested = sum(s * p for s, p in zip(shares, prices))
        cash = budget - invested
        best = None
        for i, (t, p) in enumerate(zip(targets, prices)):
            cur = shares[i] * p / invested if invested > 0 else 0.0
            gap = t - cur
            if p <= cash and gap > 0:
                key = (-gap, -t, i)
                best = key if best is None or key < best else best
        if best is None:
            return shares, cash
        shares[best[2]] += 1


def test_top_up_matches_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for pid in range(1, 9):
        n = rng.randint(1, 7)
        raw = [rng.random() for _ in range(n)]
        ws = [r / sum(raw) for r in raw]
        prices = [round(rng.uniform(1, 150), 2) for _ in range(n)]
        budget = rng.choice([300.0, 1000.0, 2500.0])
        names = [f"T{pid}{i}" for i in range(n)]
        floor = [int(np.floor(w * budget / p)) for w, p in zip(ws, prices)]
        got, cash = _brute_top_up(ws, prices, floor, budget)
        expected[pid] = ({nm: s for nm, s in zip(names, got) if s > 0}, cash)
        rows += [(pid, nm, w, p, budget) for nm, w, p in zip(names, ws, prices)]
    df = spark.createDataFrame(rows, "portfolio_id bigint, ticker string, target_weight double, "
                                     "price double, budget double")
    params = df.select("portfolio_id", "budget").distinct()
    floor = construct.floor_allocation(df.drop("budget"), params)
    out = construct.share_allocation(floor).toPandas()
    for pid, (want, cash) in expected.items():
        part = out[out["portfolio_id"] == pid]
        assert dict(zip(part["ticker"], part["shares"])) == want
        if len(part):
            assert part["leftover_cash"].iloc[0] == pytest.approx(cash, abs=1e-9)
            assert part["dollar_amount"].sum() + part["leftover_cash"].iloc[0] == \
                pytest.approx(part["dollar_amount"].sum() + cash, abs=1e-6)
            assert part["leftover_cash"].iloc[0] >= 0


def test_optimal_weights_laws_and_zero_gap(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    w = q.optimal_weights(spark, root).cache()
    sums = w.groupBy("portfolio_id").agg(F.sum("weight").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1) <= 1e-4 for r in sums)
    cands = q.scored_candidates(spark, root)
    ww = w.join(cands.select("portfolio_id", "ticker", "annualised_return"),
                ["portfolio_id", "ticker"])
    params = q._params(spark, root)
    audit = construct.constraint_audit(ww, params).collect()
    assert all(r["all_ok"] for r in audit)
    gaps = construct.optimality_gap(ww, q._t(spark, root, "fact_return_covariance"),
                                    params).collect()
    # the cleaned (rounded) optimum leaves no first-order improvement beyond rounding
    assert all(r["gap"] is not None and r["gap"] < 1e-3 for r in gaps)


def test_clean_weight_rounding(spark):
    df = spark.createDataFrame([(0.00009,), (0.123456,), (0.5,), (-0.00005,)], "weight double")
    got = [r["weight"] for r in construct.clean_weights(df).collect()]
    assert got == [0.12346, 0.5]


def test_a_mandate_without_an_answer_does_not_stop_the_others(spark):
    cands, cov, mandates = _fixture_problem(spark, 0.20, 0.40)
    both = mandates.union(mandates.withColumn("portfolio_id", F.lit(2).cast("bigint")))
    # Made up: the names of the second mandate have variances below zero, so it has no optimum.
    odd = F.concat(F.lit("odd"), F.col("ticker"))
    second = cands.withColumn("portfolio_id", F.lit(2).cast("bigint")).withColumn("ticker", odd)
    names = second.select("ticker").distinct()
    bad = names.select(F.col("ticker").alias("ticker_a")).join(
        names.select(F.col("ticker").alias("ticker_b"))).where("ticker_a <= ticker_b").withColumn(
        "covariance_annual", F.when(F.col("ticker_a") == F.col("ticker_b"), -1.0).otherwise(0.0))
    got = construct.optimal_weights(cands.union(second), cov.unionByName(bad, allowMissingColumns=True), both)
    assert {r.portfolio_id for r in got.collect()} == {1}


def test_errors_name_what_each_mandate_lacks(spark):
    names = spark.createDataFrame(
        [(1, "AA", 0.1, 5.0), (1, "BB", None, 5.0), (2, "AA", 0.1, 5.0), (2, "BB", 0.2, 5.0), (2, "CC", 0.2, 5.0),
         (4, "AA", 0.1, 5.0), (5, "AA", 0.1, 5.0), (5, "BB", 0.1, 5.0)],
        "portfolio_id long, ticker string, annualised_return double, price double")
    cov = spark.createDataFrame(
        [(a, b, 0.1, 0.1, 0.1, 250) for a, b in [("AA", "AA"), ("AA", "BB"), ("BB", "BB"), ("AA", "CC")]],
        "ticker_a string, ticker_b string, correlation double, covariance_daily double, "
        "covariance_annual double, common_trading_days long")
    status = spark.createDataFrame(
        [(1, "too_few_candidates"), (2, "missing_covariance"), (3, "infeasible"), (4, "ok"), (5, "ok"), (6, "ok")],
        "portfolio_id long, status string")
    targets = spark.createDataFrame([(5, "AA", None), (5, "BB", 2.0), (6, "AA", 2.0)],
                                    "portfolio_id long, ticker string, price double")
    final = construct.final_status(status, targets)
    got = {r.portfolio_id: (r.error, r.tickers) for r in
           construct.mandate_errors(final, names, cov, targets).where("message <> ''").collect()}
    # BB and CC lack their pair, and CC the pair with itself.
    assert got == {1: ("too_few_candidates", ["AA"]), 2: ("missing_covariance", ["BB", "CC"]),
                   3: ("infeasible", []), 4: ("not_solved", []), 5: ("missing_price", ["AA"])}
