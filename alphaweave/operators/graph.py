"""The strong-correlation graph and its measures, as DataFrame jobs.

Nodes are tickers; an undirected edge joins two tickers whose resolved
correlation exceeds a threshold in absolute value (strong negative links
count), weighted by |correlation|.  Whole-table measures that need
iteration (components, eigenvector centrality, local-moving communities)
loop over DataFrames: each step is a join and an aggregation, one small
action per step checks convergence, and lineage is cut by writing each
step's state.  Graphs of bounded size (one mandate's shortlist, one
component) are solved inside one task per group.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaweave.operators import graph_local
from alphaweave.operators.covariance import pair_correlations
from alphaweave.operators.ranking import dense_sequence
from alphaweave.session import checkpoint_root, stored
from alphaweave.sources.schemas import DEFAULT_CORRELATION_THRESHOLD


def strong_edges(pairs: DataFrame, threshold) -> DataFrame:
    """Edges from resolved pair correlations; ``threshold`` is a number or column."""
    t = F.lit(threshold) if isinstance(threshold, (int, float)) else threshold
    c = F.col("correlation")
    return (pairs.where(c.isNotNull() & ~F.isnan(c) & (F.abs(c) > t))
            .withColumn("weight", F.abs(c)))


def correlation_edges(cov: DataFrame, threshold: float = DEFAULT_CORRELATION_THRESHOLD) -> DataFrame:
    """One row per unordered pair (ticker_a < ticker_b) above the threshold."""
    return strong_edges(pair_correlations(cov), threshold).select(
        "ticker_a", "ticker_b", "weight", "correlation")


def graph_nodes(cov: DataFrame) -> DataFrame:
    """Tickers of off-diagonal rows; a ticker with only a diagonal row is no node."""
    return (cov.where(F.col("ticker_a") != F.col("ticker_b"))
            .select(F.explode(F.array("ticker_a", "ticker_b")).alias("ticker"))
            .distinct())


def both_directions(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Directed adjacency (src, dst, weight, correlation) from undirected edges."""
    g = list(group)
    fwd = edges.select(*g, F.col("ticker_a").alias("src"), F.col("ticker_b").alias("dst"),
                       "weight", "correlation")
    rev = edges.select(*g, F.col("ticker_b").alias("src"), F.col("ticker_a").alias("dst"),
                       "weight", "correlation")
    return fwd.unionByName(rev)


def degrees(nodes: DataFrame, edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    g = list(group)
    ends = (edges.select(*g, F.explode(F.array("ticker_a", "ticker_b")).alias("ticker"))
            .groupBy(*g, "ticker").agg(F.count(F.lit(1)).alias("degree")))
    return (nodes.join(ends, [*g, "ticker"], "left")
            .select(*g, "ticker", F.coalesce(F.col("degree"), F.lit(0)).cast("bigint")
                    .alias("degree")))


def degree_centrality(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    n = nodes.count()
    deg = degrees(nodes, edges)
    value = F.lit(1.0) if n <= 1 else F.col("degree") / float(n - 1)
    return deg.select("ticker", value.cast("double").alias("degree_centrality"))


def neighbours(edges: DataFrame) -> DataFrame:
    return both_directions(edges).select(
        F.col("src").alias("ticker"), F.col("dst").alias("neighbour"), "correlation", "weight")


def two_hop_neighbours(edges: DataFrame) -> DataFrame:
    """Pairs two links apart and not linked, with their number of common neighbours.

    The wedge join is keyed on the middle node; AQE's skew handling splits a
    hub's partition, and the counts are combined map-side.
    """
    adj = both_directions(edges).select("src", "dst")
    left = adj.select(F.col("src").alias("ticker"), F.col("dst").alias("mid"))
    right = adj.select(F.col("src").alias("mid"), F.col("dst").alias("other"))
    wedges = (left.join(right, "mid").where(F.col("ticker") != F.col("other"))
              .groupBy("ticker", "other").agg(F.count(F.lit(1)).cast("bigint").alias("via")))
    direct = adj.select(F.col("src").alias("ticker"), F.col("dst").alias("other"))
    return wedges.join(direct, ["ticker", "other"], "left_anti")


def neighbours_per_sector(edges: DataFrame, dim: DataFrame) -> DataFrame:
    rows = neighbours(edges)
    s1 = dim.select("ticker", "sector")
    s2 = dim.select(F.col("ticker").alias("neighbour"), F.col("sector").alias("neighbour_sector"))
    joined = rows.join(s1, "ticker", "left").join(s2, "neighbour", "left")
    return joined.groupBy("sector", "neighbour_sector").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("ticker").alias("tickers"),
        F.avg("weight").alias("avg_weight"))


# ------------------------------------------------------------ iterations

def _cut(df: DataFrame, step: int) -> DataFrame:
    """Write a loop's state and read it back.

    The state is node-sized (never edge-sized), so writing it each step is
    cheap next to the step's join, keeps every plan one step deep, and
    bounds what a lost executor would redo.
    """
    return stored(df, f"graph-step-{step}")


ROWS_PER_LOOP_PARTITION = 2_000_000

#: Up to so many nodes a loop's state may be broadcast, which passes it through the driver each time.
MOST_NODES_BROADCAST = 20_000


def _joined_by_shuffle(df: DataFrame, nodes: int) -> DataFrame:
    """Keep the joins of a large graph's state, and of what is aggregated from it, off the driver."""
    return df.hint("merge") if nodes > MOST_NODES_BROADCAST else df


def _loop_partitions(spark, edges: DataFrame) -> int:
    """Partitions for loop state and adjacency: by edge count, capped by the session."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = edges.count()
    return max(1, min(most, -(-2 * count // ROWS_PER_LOOP_PARTITION)))


def _loop_input(df: DataFrame, partitions: int, key: str) -> DataFrame:
    """Loop-invariant adjacency: partitioned once by its join key and checkpointed,
    so each step plans against a short scan instead of the full derivation."""
    return stored(df.repartition(partitions, key), "graph-edges")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest ticker of its component.

    Min-label propagation with pointer jumping: each round takes the
    smallest label among a node and its neighbours, then replaces a label by
    its own label (shortcut), which roughly halves path lengths per round.
    Labels only ever fall, so the rounds end when none does.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    parts = _loop_partitions(spark, edges)
    adj = _loop_input(both_directions(edges).select("src", "dst"), parts, "src")
    labels = nodes.select("ticker", F.col("ticker").alias("label"))
    for step in itertools.count(1):
        nb = (adj.join(labels.withColumnRenamed("ticker", "src"), "src")
              .groupBy(F.col("dst").alias("ticker")).agg(F.min("label").alias("nb")))
        prop = (labels.join(nb, "ticker", "left")
                .select("ticker", F.col("label").alias("old"),
                        F.least("label", F.coalesce("nb", "label")).alias("label")))
        prop = _cut(prop, step)
        jump = prop.alias("p").join(prop.alias("q"), F.col("p.label") == F.col("q.ticker"), "left")
        new = jump.select(F.col("p.ticker").alias("ticker"), F.col("p.old").alias("old"),
                          F.least(F.col("p.label"), F.coalesce(F.col("q.label"), F.col("p.label")))
                          .alias("label"))
        new = _cut(new, step)
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("ticker", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return (labels.join(sizes, "label")
            .select("ticker", F.col("label").alias("component"), "component_size"))


def eigenvector_centrality(nodes: DataFrame, edges: DataFrame,
                           max_steps: int = graph_local.MAX_STEPS,
                           tol: float = graph_local.TOLERANCE) -> DataFrame:
    """Weighted power iteration on (A + I), L2-normalised, from 1/n.

    Stops after the first step whose L1 change is below n * tol; zeros if
    ``max_steps`` pass.  One aggregate per step yields this step's norm and
    the previous step's change, so the loop runs one action per step.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("ticker", F.lit(0.0).alias("eigenvector_centrality"))
    parts = _loop_partitions(spark, edges)
    adj = _loop_input(both_directions(edges).select("src", "dst", "weight"), parts, "src")
    # columns: ticker, prev (x_{k-1}), x (x_k)
    state = nodes.select("ticker", F.lit(None).cast("double").alias("prev"),
                         F.lit(1.0 / n).alias("x")).repartition(parts, "ticker")
    state = _cut(state, 0)
    result = None
    for step in range(1, max_steps + 2):
        contrib = (adj.join(state.select(F.col("ticker").alias("src"), "x"), "src")
                   .groupBy(F.col("dst").alias("ticker"))
                   .agg(F.sum(F.col("weight") * F.col("x")).alias("ax")))
        y = (state.join(contrib, "ticker", "left")
             .select("ticker", "prev", "x",
                     (F.col("x") + F.coalesce(F.col("ax"), F.lit(0.0))).alias("y")))
        y = _cut(y, step)
        stats = y.agg(F.sum(F.col("y") * F.col("y")).alias("norm2"),
                      F.sum(F.abs(F.col("x") - F.col("prev"))).alias("change")).first()
        if step > 1 and stats["change"] is not None and stats["change"] < n * tol:
            result = y.select("ticker", F.col("x").alias("eigenvector_centrality"))
            break
        if step > max_steps:
            break
        norm = math.sqrt(stats["norm2"] or 0.0)
        if norm == 0:
            break
        state = y.select("ticker", F.col("x").alias("prev"), (F.col("y") / norm).alias("x"))
    if result is None:
        return nodes.select("ticker", F.lit(0.0).alias("eigenvector_centrality"))
    return result


# ------------------------------------------------------------ communities

COMMUNITY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("community", T.StringType()),
])


def _greedy_per_group(total_weight: float | None, group: Sequence[str]):
    group = list(group)

    def run(key, nodes_pdf: pd.DataFrame, edges_pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(nodes_pdf["ticker"].tolist())
        index = {t: i for i, t in enumerate(names)}
        src = [index[t] for t in edges_pdf["ticker_a"]]
        dst = [index[t] for t in edges_pdf["ticker_b"]]
        comm = graph_local.greedy_modularity(len(names), src, dst, edges_pdf["weight"].tolist(),
                                             total_weight, names)
        smallest = {}
        for t, c in zip(names, comm):
            smallest.setdefault(int(c), t)
        out = pd.DataFrame({"ticker": names,
                            "community": [smallest[int(c)] for c in comm]})
        for i, g in enumerate(group):
            out.insert(i, g, key[i])
        return out
    return run


def _community_schema(nodes: DataFrame, group: Sequence[str]) -> T.StructType:
    fields = [nodes.schema[g] for g in group]
    return T.StructType(fields + list(COMMUNITY_SCHEMA.fields))


def greedy_communities_by_group(nodes: DataFrame, edges: DataFrame, group: Sequence[str],
                                total_weight: float | None = None) -> DataFrame:
    """Exact greedy modularity per group (bounded groups), one task per group."""
    g = list(group)
    # Fresh names on the edge side keep the two co-grouped sides distinct
    # even when both derive from the same frame.
    e = edges.select(*[F.col(c).alias(f"_e_{c}") for c in g], "ticker_a", "ticker_b", "weight")
    return (nodes.select(*g, "ticker").groupBy(*g)
            .cogroup(e.groupBy(*[f"_e_{c}" for c in g]))
            .applyInPandas(_greedy_per_group(total_weight, g), _community_schema(nodes, g)))


def local_moving_communities(nodes: DataFrame, edges: DataFrame,
                             least_gain: float = 1e-6) -> DataFrame:
    """Parallel local moves (first phase of Louvain) as DataFrame rounds.

    Each round every node in a hashed half of the nodes moves to the
    neighbouring community with the largest modularity gain, if positive.
    Moves follow edges, so a label never leaves its connected component.
    Ends when each half in turn has raised modularity by less than ``least_gain``, and
    returns the best partition it met. An edge from a node to itself counts towards the
    node's degree and never towards a move.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    parts = _loop_partitions(spark, edges)
    ends = _loop_input(both_directions(edges).select("src", "dst", "weight"), parts, "src")
    adj = ends.where(F.col("src") != F.col("dst"))
    m = edges.agg(F.sum("weight")).first()[0] or 0.0
    deg = (ends.groupBy(F.col("src").alias("ticker")).agg(F.sum("weight").alias("k")))
    state = (nodes.select("ticker").join(deg, "ticker", "left")
             .select("ticker", F.col("ticker").alias("community"),
                     F.coalesce(F.col("k"), F.lit(0.0)).alias("k")))
    state = _cut(state, 0)
    size = state.count()
    state = _joined_by_shuffle(state, size)
    if m <= 0:
        return state.select("ticker", "community")
    quiet, last, found = 0, -1.0, state
    for rnd in itertools.count(1):
        tot = state.groupBy("community").agg(F.sum("k").alias("tot"))
        links = (adj.join(state.select(F.col("ticker").alias("dst"), F.col("community").alias("c")),
                          "dst")
                 .groupBy(F.col("src").alias("ticker"), "c").agg(F.sum("weight").alias("kc")))
        cand = (links.join(state, "ticker").join(tot.withColumnRenamed("community", "c"), "c"))
        own_tot = F.col("tot") - F.when(F.col("c") == F.col("community"), F.col("k")).otherwise(0.0)
        cand = cand.withColumn("gain", F.col("kc") - F.col("k") * own_tot / (2.0 * m))
        stay = (cand.where(F.col("c") == F.col("community"))
                .select("ticker", F.col("gain").alias("stay")))
        best = (cand.where(F.col("c") != F.col("community"))
                .groupBy("ticker")
                .agg(F.min_by("c", F.struct(-F.col("gain"), F.col("c"))).alias("target"),
                     F.max("gain").alias("best")))
        moves = (best.join(_joined_by_shuffle(stay, size), "ticker", "left")
                 .where((F.col("best") > F.coalesce(F.col("stay"), F.lit(0.0)) + 1e-12)
                        & (F.pmod(F.xxhash64(F.col("ticker"), F.lit(rnd)), F.lit(2)) == 0))
                 .select("ticker", "target"))
        new = (state.join(moves, "ticker", "left")
               .select("ticker", F.coalesce(F.col("target"), F.col("community")).alias("community"),
                       "k"))
        state = _joined_by_shuffle(_cut(new, rnd), size)
        score = modularity(state.select("ticker", F.col("community").alias("community_id")), edges).first()["modularity"]
        quiet = quiet + 1 if score - last < least_gain else 0
        if score > last:
            last, found = score, state
        if quiet >= 2:
            break
    return found.select("ticker", "community")


def contracted_edges(edges: DataFrame, assign: DataFrame) -> DataFrame:
    """The graph whose nodes are the communities: summed weights between and within them."""
    side = assign.select("ticker", "community")
    ends = (edges.select("ticker_a", "ticker_b", "weight")
            .join(side.toDF("ticker_a", "ca"), "ticker_a").join(side.toDF("ticker_b", "cb"), "ticker_b"))
    return (ends.groupBy(F.least("ca", "cb").alias("ticker_a"), F.greatest("ca", "cb").alias("ticker_b"))
            .agg(F.sum("weight").alias("weight")).withColumn("correlation", F.lit(None).cast("double")))


def multilevel_communities(nodes: DataFrame, edges: DataFrame,
                           least_gain: float = 1e-6) -> DataFrame:
    """Local moves, then the same among whole communities, as long as modularity rises.

    Each level contracts the communities found so far into single nodes, so that they can join
    each other, which moves of single nodes cannot do. No level holds a component in one task, and
    a level that gains less than ``least_gain`` is dropped: the result is never worse than the
    first level's.
    """
    def score(level: DataFrame, of: DataFrame) -> float:
        return modularity(level.withColumnRenamed("community", "community_id"), of).first()["modularity"]

    level = local_moving_communities(nodes, edges, least_gain)
    assign, best = level, score(level, edges)
    while True:
        edges = stored(contracted_edges(edges, level), "graph-level")
        level = local_moving_communities(
            level.select(F.col("community").alias("ticker")).distinct(), edges, least_gain)
        reached = score(level, edges)
        if reached - best < least_gain:
            return assign
        best = reached
        assign = stored(assign.join(level.toDF("community", "joined"), "community").select(
            "ticker", F.col("joined").alias("community")), "graph-level")


def number_communities(assign: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Replace community labels by 0, 1, 2, ... by size descending, then smallest ticker."""
    g = list(group)
    stats = assign.groupBy(*g, "community").agg(
        F.count(F.lit(1)).alias("community_size"), F.min("ticker").alias("_first"))
    if g:
        ids = stats.withColumn("community_id", (F.row_number().over(
            Window.partitionBy(*g).orderBy(F.col("community_size").desc(), "_first")) - 1)
            .cast("bigint"))
    else:
        ids = dense_sequence(stats.withColumn("_neg", -F.col("community_size")),
                             ["_neg", "_first"], "community_id").drop("_neg")
    return (assign.join(ids, [*g, "community"])
            .select(*g, "ticker", "community_id", F.col("community_size").cast("bigint")))


def modularity(assign: DataFrame, edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Modularity of a partition (per group), from two aggregations."""
    g = list(group)
    c = assign.select(*g, "ticker", "community_id")
    ca = c.withColumnRenamed("ticker", "ticker_a").withColumnRenamed("community_id", "ca")
    cb = c.withColumnRenamed("ticker", "ticker_b").withColumnRenamed("community_id", "cb")
    e = edges.join(ca, [*g, "ticker_a"]).join(cb, [*g, "ticker_b"])
    inside = e.groupBy(*g).agg(F.sum(F.when(F.col("ca") == F.col("cb"), F.col("weight"))
                                     .otherwise(0.0)).alias("inside"),
                               F.sum("weight").alias("m"))
    ends = (e.select(*g, F.col("ca").alias("cid"), "weight")
            .unionByName(e.select(*g, F.col("cb").alias("cid"), "weight"))
            .groupBy(*g, "cid").agg(F.sum("weight").alias("d")))
    if not g:
        totals = inside.first()
        if totals is None or not totals["m"]:
            return assign.sparkSession.range(1).select(F.lit(0.0).alias("modularity"))
        m = float(totals["m"])
        return ends.agg((F.lit(float(totals["inside"]) / m)
                         - F.sum((F.col("d") / (2 * m)) ** 2)).alias("modularity"))
    spread = ends.join(inside, g)
    return (spread.groupBy(*g, "inside", "m")
            .agg(F.sum((F.col("d") / (2 * F.col("m"))) ** 2).alias("expected"))
            .select(*g, (F.col("inside") / F.col("m") - F.col("expected")).alias("modularity")))


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Greedy modularity communities, solved per connected component.

    A merge only joins communities linked by an edge, and the gain of a
    merge depends on the global edge weight m and on that component alone;
    so each component is solved in its own task with the global m. For a graph
    with a component that one task cannot hold, call
    ``multilevel_communities`` instead.
    """
    comps = connected_components(nodes, edges).select("ticker", "component")
    m = edges.agg(F.sum("weight")).first()[0] or 0.0
    own = edges.join(comps.withColumnRenamed("ticker", "ticker_a"), "ticker_a")
    return greedy_communities_by_group(comps, own, ["component"], m).select(
        "ticker", "community", F.lit("greedy_modularity").alias("method"))


def community_table(nodes: DataFrame, edges: DataFrame, assign: DataFrame) -> DataFrame:
    """Numbered communities with their size, the method and the partition's modularity."""
    numbered = number_communities(assign.select("ticker", "community")).cache()
    q = modularity(numbered, edges).first()["modularity"]
    return (numbered.join(assign.select("ticker", "method"), "ticker")
            .select("ticker", "community_id", "community_size", "method",
                    F.lit(q).cast("double").alias("modularity")))


def graph_summary(nodes: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """One row: nodes, edges, components, isolated nodes, largest component, weight."""
    deg = degrees(nodes, edges)

    def metric(df, name, expr):
        return df.agg(expr.cast("double").alias("v")).withColumn("what", F.lit(name))

    parts = (metric(deg, "nodes", F.count(F.lit(1)))
             .unionByName(metric(deg, "isolated_nodes", F.count(F.when(F.col("degree") == 0, 1))))
             .unionByName(metric(edges, "edges", F.count(F.lit(1))))
             .unionByName(metric(edges, "total_weight", F.coalesce(F.sum("weight"), F.lit(0.0))))
             .unionByName(metric(components, "components", F.countDistinct("component")))
             .unionByName(metric(components, "largest_component", F.max("component_size"))))

    def pick(name, kind):
        return F.max(F.when(F.col("what") == name, F.col("v"))).cast(kind).alias(name)

    return parts.agg(pick("nodes", "bigint"), pick("edges", "bigint"),
                     pick("components", "bigint"), pick("isolated_nodes", "bigint"),
                     pick("largest_component", "bigint"), pick("total_weight", "double"))


# ------------------------------------------------------------ bounded graphs

METRIC_FIELDS = [
    T.StructField("ticker", T.StringType()),
    T.StructField("degree_centrality", T.DoubleType()),
    T.StructField("eigenvector_centrality", T.DoubleType()),
    T.StructField("community", T.StringType()),
]


def _metrics_per_group(group: Sequence[str]):
    group = list(group)

    def run(key, nodes_pdf: pd.DataFrame, edges_pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(nodes_pdf["ticker"].tolist()))
        n = len(names)
        index = {t: i for i, t in enumerate(names)}
        src = np.array([index[t] for t in edges_pdf["ticker_a"]], dtype=np.int64)
        dst = np.array([index[t] for t in edges_pdf["ticker_b"]], dtype=np.int64)
        w = edges_pdf["weight"].to_numpy(dtype=float)
        deg = np.zeros(n)
        np.add.at(deg, src, 1.0)
        np.add.at(deg, dst, 1.0)
        dc = np.ones(n) if n <= 1 else deg / (n - 1)
        ec = graph_local.eigenvector_centrality(n, src, dst, w)
        comm = graph_local.greedy_modularity(n, src, dst, w, None, names)
        smallest = {}
        for t, c in zip(names, comm):
            smallest.setdefault(int(c), t)
        out = pd.DataFrame({"ticker": names, "degree_centrality": dc,
                            "eigenvector_centrality": ec,
                            "community": [smallest[int(c)] for c in comm]})
        for i, g in enumerate(group):
            out.insert(i, g, key[i])
        return out
    return run


def bounded_graph_metrics(nodes: DataFrame, edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Degree and eigenvector centrality and greedy communities, one task per group.

    For graphs whose size is bounded per group, such as a mandate's
    shortlist of at most ``top_n`` names.  Community ids are numbered per
    group by size descending.
    """
    g = list(group)
    schema = T.StructType([nodes.schema[c] for c in g] + METRIC_FIELDS)
    e = edges.select(*[F.col(c).alias(f"_e_{c}") for c in g], "ticker_a", "ticker_b", "weight")
    raw = (nodes.select(*g, "ticker").groupBy(*g).cogroup(e.groupBy(*[f"_e_{c}" for c in g]))
           .applyInPandas(_metrics_per_group(g), schema))
    numbered = number_communities(raw.select(*g, "ticker", "community"), g)
    return (raw.join(numbered, [*g, "ticker"])
            .select(*g, "ticker", "community_id", "degree_centrality", "eigenvector_centrality"))


def community_exposure(holdings: DataFrame, communities: DataFrame) -> DataFrame:
    """Per portfolio and correlation community: names, planned weight, redundancy.

    Names in one community move together, so two or more held names of the
    same community are flagged redundant.  ``concentration`` is the
    Herfindahl index of the portfolio's weight over communities (names
    outside the graph count as their own community).
    """
    from alphaweave.operators.model import recommended_holdings
    held = recommended_holdings(holdings).select("portfolio_id", "ticker", "target_weight")
    j = held.join(communities.select("ticker", "community_id"), "ticker", "left")
    group = F.coalesce(F.col("community_id").cast("string"), F.concat(F.lit("~"), F.col("ticker")))
    per = j.groupBy("portfolio_id", group.alias("_grp"), "community_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("names"),
        F.sort_array(F.collect_set("ticker")).alias("tickers"),
        F.sum("target_weight").alias("weight"))
    totals = per.groupBy("portfolio_id").agg(
        F.sum("weight").alias("_total"),
        F.sum(F.col("weight") * F.col("weight")).alias("_sq"))
    out = per.join(totals, "portfolio_id")
    return out.select(
        "portfolio_id", "community_id", "names", "tickers", "weight",
        (F.col("weight") / F.col("_total")).alias("share"),
        (F.col("names") > 1).alias("redundant"),
        (F.col("_sq") / (F.col("_total") * F.col("_total"))).alias("concentration"))
