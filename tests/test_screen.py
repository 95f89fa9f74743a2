"""Value screen on the 10-name fixture: scores, shortlist, price, contracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alphaweave.operators import screen
from alphaweave.operators.contracts import InputDefect
from tests import fixtures as fx

#: Worked by hand: the mean of the sector ranks of a low P/E, a low price to book and a high
#: return on equity. AMPER and DYNAM tie on P/E.
EXPECTED_SCORES = {
    "BRINE": 2 / 3, "FLARE": 7 / 12, "GUSTO": 5 / 12, "TORCH": 1 / 6,
    "AMPER": 11 / 18, "DYNAM": 1 / 2, "VOLTA": 2 / 9,
    "CLAYS": 7 / 9, "QUARZ": 1 / 3, "FERRO": 2 / 9,
}


@pytest.fixture(scope="module")
def scored(spark):
    master = screen.security_master(fx.dim_security(spark), fx.snapshot(spark))
    return screen.value_scores(master).cache()


def test_value_scores_match_known_values(scored):
    got = {r["ticker"]: r["value_score"] for r in scored.collect()}
    assert got.keys() == EXPECTED_SCORES.keys()
    for t, v in EXPECTED_SCORES.items():
        assert got[t] == pytest.approx(v, abs=1e-6)


def test_scores_are_sector_relative_and_bounded(scored):
    got = {r["ticker"]: r["value_score"] for r in scored.collect()}
    assert got["BRINE"] > got["TORCH"]
    assert all(0 <= v <= 1 for v in got.values())


def test_shortlist_keeps_floor_inclusive_and_orders(scored):
    short = screen.value_shortlist(scored).orderBy("rank").collect()
    assert [r["ticker"] for r in short] == ["CLAYS", "BRINE", "AMPER", "FLARE", "DYNAM"]
    assert [r["rank"] for r in short] == list(range(1, 6))
    three = screen.value_shortlist(scored, top_n=3).collect()
    assert {r["ticker"] for r in three} == {"CLAYS", "BRINE", "AMPER"}


def test_implied_price_guards_non_positive_eps(spark):
    snap = fx.snapshot(spark)
    rows = {r["ticker"]: r["p"] for r in
            snap.select("ticker", screen.implied_price().alias("p")).collect()}
    assert rows["GUSTO"] is None
    assert rows["BRINE"] == pytest.approx(32.0)


def test_thin_sector_has_no_score(spark):
    keep = [t for t in fx.NAMES if t not in ("FLARE", "GUSTO", "TORCH")]
    master = screen.security_master(fx.dim_security(spark, keep), fx.snapshot(spark, keep))
    got = {r["ticker"]: r["value_score"] for r in screen.value_scores(master).collect()}
    assert got["BRINE"] is None
    assert got["AMPER"] is not None


def test_null_sector_and_nan_factor(spark):
    dim = fx.dim_security(spark).withColumn(
        "sector", F.when(F.col("ticker") == "BRINE", None).otherwise(F.col("sector")))
    snap = fx.snapshot(spark).withColumn(
        "pe_ratio_ttm", F.when(F.col("ticker") == "AMPER", float("nan"))
        .otherwise(F.col("pe_ratio_ttm")))
    from alphaweave.sources.tables import nan_to_null
    got = {r["ticker"]: r for r in
           screen.value_scores(screen.security_master(dim, nan_to_null(snap))).collect()}
    assert got["BRINE"]["value_score"] is None and got["BRINE"]["sector_size"] is None
    assert got["AMPER"]["pe_score"] is None and got["AMPER"]["value_score"] is not None


def test_contract_failures(spark):
    with pytest.raises(InputDefect):
        screen.security_master(fx.dim_security(spark).drop("sector"), fx.snapshot(spark))
    dim = fx.dim_security(spark)
    with pytest.raises(InputDefect):
        screen.security_master(dim.unionByName(dim.limit(1)), fx.snapshot(spark))
    with pytest.raises(InputDefect):
        screen.security_master(dim, fx.snapshot(spark, suffix="_X"))
