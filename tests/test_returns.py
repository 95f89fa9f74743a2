"""Return statistics and group positions against numpy and pandas, on invented numbers."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from alphaweave.functions import measures
from alphaweave.operators import ranking


def test_positions_and_medians_equal_pandas(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 30, 300).round(1), [0.0, -0.0, 1e300, -1e300, 5e-324], [7.0] * 200])
    data = pd.DataFrame({"g": rng.choice(["a", "b", None], len(values)), "v": values, "w": values[::-1]})
    data.loc[::9, "v"] = np.nan
    rows = spark.createDataFrame([(g, None if np.isnan(v) else v, w) for g, v, w in data.itertuples(index=False)],
                                 "g string, v double, w double")
    filled = data.dropna(subset=["v"]).fillna({"g": ""})
    ranks = filled.groupby("g").v.rank(method="average")
    want = {(g or None, v): r for g, v, r in zip(filled.g, filled.v, ranks)}
    got = {(r.g, r.v): r.before + (r.n + 1) / 2 for r in ranking.value_positions(rows, ["g"], "v").collect()}
    assert got == want
    medians = {r.g: (r.mv, r.mw) for r in measures.medians_by(rows, {"mv": "v", "mw": "w"}, "g").collect()}
    by = data.fillna({"g": ""}).groupby("g")[["v", "w"]].median()
    assert medians == {g or None: (row.v, row.w) for g, row in by.iterrows()}
    assert measures.medians_by(rows, {"mv": "v"}).first().mv == data.v.median()
    assert measures.medians_by(rows.limit(0), {"mv": "v"}).first().mv is None


def test_approximate_median_keeps_its_rank_error(spark):
    rows = spark.range(10_001).selectExpr("cast(pow(id, 2) as double) v")
    found = rows.agg(measures.approx_median("v", 0.01).alias("m")).first().m
    assert abs(found ** 0.5 - 5000) <= 100
