"""Correlation graph on the 10-name fixture and laws on the shared tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaweave.operators import covariance, graph, graph_local
from alphaweave.plans import queries as q
from tests import fixtures as fx


@pytest.fixture(scope="module")
def fixture_graph(spark):
    cov = fx.covariance(spark)
    return graph.graph_nodes(cov).cache(), graph.correlation_edges(cov).cache()


def test_edges_within_sectors_only(fixture_graph):
    nodes, edges = fixture_graph
    assert nodes.count() == 10
    rows = edges.collect()
    assert len(rows) == 12
    assert all(fx.SECTOR_OF[r["ticker_a"]] == fx.SECTOR_OF[r["ticker_b"]] for r in rows)
    assert all(r["ticker_a"] < r["ticker_b"] and r["weight"] == fx.SAME_SECTOR for r in rows)


def test_high_threshold_keeps_isolated_nodes(spark):
    cov = fx.covariance(spark)
    nodes, edges = graph.graph_nodes(cov), graph.correlation_edges(cov, 0.99)
    assert edges.count() == 0
    deg = graph.degrees(nodes, edges).collect()
    assert len(deg) == 10 and all(r["degree"] == 0 for r in deg)


def test_centralities(fixture_graph):
    nodes, edges = fixture_graph
    peers = {"Energy": 3, "Utilities": 2, "Materials": 2}
    for r in graph.degree_centrality(nodes, edges).collect():
        assert r["degree_centrality"] == pytest.approx(peers[fx.SECTOR_OF[r["ticker"]]] / 9)
    # The largest clique takes all: four equal entries of norm 1.
    for r in graph.eigenvector_centrality(nodes, edges).collect():
        want = 0.5 if fx.SECTOR_OF[r["ticker"]] == "Energy" else 0.0
        assert r["eigenvector_centrality"] == pytest.approx(want, abs=1e-4)


def test_communities_equal_sectors(fixture_graph):
    nodes, edges = fixture_graph
    table = graph.community_table(nodes, edges, graph.communities(nodes, edges)).collect()
    groups = {}
    for r in table:
        groups.setdefault(r["community_id"], set()).add(fx.SECTOR_OF[r["ticker"]])
    assert sorted(groups) == [0, 1, 2]
    assert all(len(s) == 1 for s in groups.values())
    assert table[0]["modularity"] == pytest.approx(5 / 8)


def test_component_of_a_long_chain(spark):
    names = [f"N{i:03d}" for i in range(60)]
    nodes = spark.createDataFrame([(t,) for t in names], "ticker string")
    edges = spark.createDataFrame(
        [(a, b, 1.0, 1.0) for a, b in zip(names, names[1:])],
        "ticker_a string, ticker_b string, correlation double, weight double")
    found = graph.connected_components(nodes, edges).collect()
    assert {(r["component"], r["component_size"]) for r in found} == {("N000", 60)}


def test_components_and_negative_links(spark):
    # made-up pairs: one strong negative link, one weak link, one NaN
    rows = [("A", "B", -0.9), ("B", "C", 0.2), ("C", "D", float("nan")), ("D", "E", 0.8)]
    df = spark.createDataFrame(
        [(a, b, c, c, c, 252, None, None) for a, b, c in rows],
        "ticker_a string, ticker_b string, correlation double, covariance_daily double, "
        "covariance_annual double, common_trading_days bigint, sector_a string, sector_b string")
    from alphaweave.sources.tables import nan_to_null
    cov = nan_to_null(df)
    nodes, edges = graph.graph_nodes(cov), graph.correlation_edges(cov)
    assert {(r["ticker_a"], r["ticker_b"]) for r in edges.collect()} == {("A", "B"), ("D", "E")}
    comps = {r["ticker"]: (r["component"], r["component_size"]) for r in
             graph.connected_components(nodes, edges).collect()}
    assert comps == {"A": ("A", 2), "B": ("A", 2), "C": ("C", 1), "D": ("D", 2), "E": ("D", 2)}


def _whole_graph(spark, root):
    nodes, edges = q._graph(spark, root)
    return nodes.cache(), edges.cache()


def test_eigenvector_matches_dense_iteration(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    nodes, edges = _whole_graph(spark, root)
    got = {r[0]: r[1] for r in graph.eigenvector_centrality(nodes, edges).collect()}
    names = sorted(got)
    idx = {t: i for i, t in enumerate(names)}
    e = edges.collect()
    want = graph_local.eigenvector_centrality(
        len(names), [idx[r[0]] for r in e], [idx[r[1]] for r in e], [r[2] for r in e])
    assert max(abs(got[t] - want[idx[t]]) for t in names) < 1e-9


@pytest.mark.parametrize("method", ["greedy", "local_moving"])
def test_community_laws(spark, method):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    nodes, edges = _whole_graph(spark, root)
    if method == "greedy":
        assign = graph.communities(nodes, edges)
    else:
        assign = graph.multilevel_communities(nodes, edges).withColumn("method", F.lit(method))
    table = graph.community_table(nodes, edges, assign).toPandas()
    comps = graph.connected_components(nodes, edges).toPandas().set_index("ticker")
    deg = graph.degrees(nodes, edges).toPandas().set_index("ticker")["degree"]
    table["component"] = table["ticker"].map(comps["component"])
    # nodes of different components never share a label
    assert (table.groupby("community_id")["component"].nunique() == 1).all()
    # isolated nodes stand alone
    iso = table[table["ticker"].map(deg) == 0]
    assert (iso["community_size"] == 1).all()
    # ids 0, 1, 2, ... by size descending
    sizes = table.groupby("community_id")["ticker"].count().sort_index()
    assert list(sizes.index) == list(range(len(sizes)))
    assert all(np.diff(sizes.to_numpy()) <= 0)
    assert -0.5 <= table["modularity"].iloc[0] <= 1


def _modularity(labels, edges):
    """Modularity from its definition: weight within communities less what chance would put there."""
    total, degree = sum(w for _, _, w in edges), {}
    for a, b, w in edges:
        degree[a], degree[b] = degree.get(a, 0) + w, degree.get(b, 0) + w
    within = sum(w for a, b, w in edges if labels[a] == labels[b])
    chance = sum(degree[a] * degree[b] for a in degree for b in degree if labels[a] == labels[b])
    return within / total - chance / (2 * total) ** 2


def test_communities_join_beyond_single_moves(spark):
    # A chain of 48 names, a separate pair and a name without links.
    names = [f"N{i:02d}" for i in range(51)]
    rows = [(names[i], names[i + 1], 1.0) for i in range(47)] + [(names[48], names[49], 0.5)]
    nodes = spark.createDataFrame([(n,) for n in names], "ticker string")
    edges = spark.createDataFrame([(*r, r[2]) for r in rows],
                                  "ticker_a string, ticker_b string, weight double, correlation double")
    one = dict(map(tuple, graph.local_moving_communities(nodes, edges).collect()))
    more = dict(map(tuple, graph.multilevel_communities(nodes, edges).select("ticker", "community").collect()))
    assert set(one) == set(more) == set(names)
    assert _modularity(more, rows) > _modularity(one, rows) + 0.01
    assert more["N48"] == more["N49"] not in {more[n] for n in names[:48]} and more["N50"] == "N50"
    table = graph.community_table(nodes, edges, spark.createDataFrame(
        [(*r, "m") for r in more.items()], "ticker string, community string, method string"))
    assert abs(table.first()["modularity"] - _modularity(more, rows)) < 1e-9
    assert graph.multilevel_communities(nodes, edges.limit(0)).count() == len(names)
    assert graph.multilevel_communities(nodes.limit(0), edges.limit(0)).count() == 0


def test_wide_matrix_keeps_the_order_and_the_gaps(spark):
    cov = spark.createDataFrame(
        [("AA", "AA", 0.1), ("CC", "AA", 0.3), ("BB", "ZZ", 0.9)],
        "ticker_a string, ticker_b string, covariance_annual double").selectExpr(
        "*", "0d correlation", "0d covariance_daily", "1L common_trading_days")
    rows = covariance.wide_matrix(cov, ["CC", "AA", "BB"]).collect()
    assert [tuple(r) for r in rows] == [(0, "CC", None, 0.3, None), (1, "AA", 0.3, 0.1, None),
                                        (2, "BB", None, None, None)]


def test_community_exposure_of_a_known_portfolio(spark):
    held = spark.createDataFrame(
        [(1, "AA", 0.5, "recommendation"), (1, "BB", 0.25, "recommendation"), (1, "CC", 0.25, "recommendation"),
         (1, "DD", 0.9, "manual")], "portfolio_id long, ticker string, target_weight double, source string")
    groups = spark.createDataFrame([("AA", 0), ("BB", 0), ("DD", 1)], "ticker string, community_id long")
    got = {tuple(r.tickers): (r.community_id, r.names, r.share, r.redundant, r.concentration)
           for r in graph.community_exposure(held, groups).collect()}
    spread = 0.75 ** 2 + 0.25 ** 2
    assert got == {("AA", "BB"): (0, 2, 0.75, True, spread), ("CC",): (None, 1, 0.25, False, spread)}


def test_a_large_graph_keeps_its_state_off_the_driver(spark, fixture_graph, monkeypatch):
    nodes, edges = fixture_graph
    small = sorted(graph.local_moving_communities(nodes, edges).collect())
    monkeypatch.setattr(graph, "MOST_NODES_BROADCAST", 5)
    large = graph.local_moving_communities(nodes, edges)
    assert sorted(large.collect()) == small
    ends = edges.select("ticker_a").join(large.withColumnRenamed("ticker", "ticker_a"), "ticker_a")
    ends.collect()
    assert "BroadcastHashJoin" not in ends._jdf.queryExecution().executedPlan().toString()
