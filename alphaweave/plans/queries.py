"""Registered queries over the portfolio tables.

Every function takes ``(spark, root)`` where ``root`` is the folder holding
the input tables, reads them whole and returns a lazy DataFrame with the
documented columns.  Jobs that write tables put them below the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaweave.functions import measures
from alphaweave.operators import (attribution, construct, contracts, covariance, graph, model, screen,
                                  track)
from alphaweave.plans import jobs
from alphaweave.session import checkpoint_root, scratch_path, stored
from alphaweave.sources.tables import read_raw, read_table, table_path
from alphaweave.streaming import arrivals

# Run timestamp used by the registered job queries, so that reruns agree.
RUN_TS = dt.datetime(2026, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _master(spark, root, validate=False):
    return screen.security_master(_t(spark, root, "dim_security"),
                                  _t(spark, root, "fact_security_snapshot"), validate)


def _scored(spark, root):
    return screen.value_scores(_master(spark, root))


def _kept(df: DataFrame) -> DataFrame:
    """Compute a shared intermediate once and cut its lineage.

    Later steps reference the scored universe, shortlists and candidates
    many times; a reliable checkpoint (to the session's shared checkpoint
    folder) runs each once and keeps the downstream plans small.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- screening

def security_master(spark: SparkSession, root: str) -> DataFrame:
    return _master(spark, root, validate=True)


def implied_price(spark: SparkSession, root: str) -> DataFrame:
    snap = _t(spark, root, "fact_security_snapshot")
    return snap.select("ticker", "pe_ratio_ttm", "eps_ttm",
                       screen.implied_price().alias("implied_price"))


def sector_pct_rank(spark: SparkSession, root: str) -> DataFrame:
    ranked = screen.sector_percentile_ranks(_master(spark, root))
    return ranked.select("ticker", "sector", "pe_pct", "pb_pct", "roe_pct")


def value_scores(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).select("ticker", "sector", "sector_size", "pe_score",
                                       "pb_score", "roe_score", "value_score")


def value_shortlist(spark: SparkSession, root: str) -> DataFrame:
    return screen.value_shortlist(_scored(spark, root)).select(
        "ticker", "sector", "value_score", F.col("rank").cast("int"))


def shortlist_per_industry(spark: SparkSession, root: str) -> DataFrame:
    short = screen.shortlist_per_group(_scored(spark, root), "industry")
    return short.select("industry", "ticker", "sector", "value_score",
                        F.col("rank").cast("int"))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    dim = _t(spark, root, "dim_security")
    snap = _t(spark, root, "fact_security_snapshot")
    scored = screen.value_scores(screen.security_master(dim, snap))
    # Three single-row aggregates, combined without a cross join.
    parts = (dim.agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit("dim_rows"))
             .unionByName(snap.agg(F.count(F.lit(1)).alias("n"))
                          .withColumn("what", F.lit("snapshot_rows")))
             .unionByName(scored.agg(F.count(F.lit(1)).alias("n"))
                          .withColumn("what", F.lit("joined")))
             .unionByName(scored.agg(F.count("value_score").alias("n"))
                          .withColumn("what", F.lit("scored")))
             .unionByName(scored.agg(F.count(F.when(F.col("value_score") >= 0.5, 1)).alias("n"))
                          .withColumn("what", F.lit("eligible"))))
    names = ["dim_rows", "snapshot_rows", "joined", "scored", "eligible"]
    row = parts.agg(*[F.max(F.when(F.col("what") == n, F.col("n"))).cast("bigint").alias(n)
                      for n in names])
    return row.withColumn("shortlisted", F.least(F.col("eligible"), F.lit(40).cast("bigint")))


def mandate_shortlists(spark: SparkSession, root: str) -> DataFrame:
    """Write the shortlist of every mandate and return the written table."""
    return stored(screen.mandate_shortlists(_kept(_scored(spark, root)),
                                            _t(spark, root, "portfolio_mandates")),
                  "mandate-shortlists")


# ---------------------------------------------------------------- model

def _measures_master(spark, root):
    return _master(spark, root)


def measures_total(spark: SparkSession, root: str) -> DataFrame:
    return measures.measures_by(_measures_master(spark, root))


def measures_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return measures.measures_by(_measures_master(spark, root), "sector")


def measures_by_index_sector(spark: SparkSession, root: str) -> DataFrame:
    return measures.measures_by(_measures_master(spark, root), "market_index", "sector")


def approx_median_pe_by_sector(spark: SparkSession, root: str) -> DataFrame:
    master = _master(spark, root).where(
        F.col("sector").isNotNull() & F.col("pe_ratio_ttm").isNotNull())
    return master.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_values"),
        measures.approx_median("pe_ratio_ttm", 0.01).alias("median_pe"))


def sector_peers(spark: SparkSession, root: str) -> DataFrame:
    return model.sector_peers(_t(spark, root, "dim_security"))


def sector_entity(spark: SparkSession, root: str) -> DataFrame:
    return model.sector_entity(_t(spark, root, "dim_security"))


def financial_history(spark: SparkSession, root: str) -> DataFrame:
    return model.financial_history(_t(spark, root, "dim_security"),
                                   _t(spark, root, "fact_annual_financials"))


def financial_trend(spark: SparkSession, root: str) -> DataFrame:
    return model.financial_trend(_t(spark, root, "fact_annual_financials"))


def financials_by_sector_year(spark: SparkSession, root: str) -> DataFrame:
    return model.financials_by_sector_year(_t(spark, root, "dim_security"),
                                           _t(spark, root, "fact_annual_financials"))


def restated_financials(spark: SparkSession, root: str) -> DataFrame:
    return model.restated_financials(read_raw(spark, root, "fact_annual_financials"))


def held_positions(spark: SparkSession, root: str) -> DataFrame:
    return model.held_positions(_t(spark, root, "dim_security"),
                                _t(spark, root, "portfolio_holdings"))


# ---------------------------------------------------------------- contracts

def contract_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for table, key in (("dim_security", ["ticker"]),
                       ("fact_security_snapshot", ["ticker"]),
                       ("fact_annual_financials", ["ticker", "fiscal_year"]),
                       ("portfolio_mandates", ["portfolio_id"])):
        part = contracts.repeated_keys(read_raw(spark, root, table), table, key)
        out = part if out is None else out.unionByName(part)
    return out


def contract_cov_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return contracts.pair_conflicts(read_raw(spark, root, "fact_return_covariance"))


def gold_contract_report(spark: SparkSession, root: str) -> DataFrame:
    return contracts.gold_contract_report(read_raw(spark, root, "dim_security"),
                                          read_raw(spark, root, "fact_security_snapshot"),
                                          read_raw(spark, root, "fact_return_covariance"))


# ---------------------------------------------------------------- covariance

def _shortlists(spark, root):
    return _kept(screen.mandate_shortlists(_kept(_scored(spark, root)),
                                           _t(spark, root, "portfolio_mandates")))


def scored_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Affordable names of every mandate with their prices and value scores."""
    return _kept(construct.affordable_candidates(_shortlists(spark, root),
                                                 _t(spark, root, "fact_security_snapshot"),
                                                 _t(spark, root, "portfolio_mandates")))


def cov_symmetric(spark: SparkSession, root: str) -> DataFrame:
    return covariance.cov_symmetric(_t(spark, root, "fact_return_covariance"))


def pair_restriction(spark: SparkSession, root: str) -> DataFrame:
    return covariance.pair_restriction(_t(spark, root, "fact_return_covariance"),
                                       _shortlists(spark, root))


def cov_matrix_complete(spark: SparkSession, root: str) -> DataFrame:
    return covariance.cov_matrix_complete(_t(spark, root, "fact_return_covariance"),
                                          _shortlists(spark, root))


def cov_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Covariance of the universe's value shortlist as a square wide matrix."""
    names = [r["ticker"] for r in
             screen.value_shortlist(_scored(spark, root)).orderBy("rank").collect()]
    return covariance.wide_matrix(_t(spark, root, "fact_return_covariance"), names)


def sector_pair_correlation(spark: SparkSession, root: str) -> DataFrame:
    return covariance.sector_pair_correlation(_t(spark, root, "fact_return_covariance"),
                                              _t(spark, root, "dim_security"))


def covariance_coverage(spark: SparkSession, root: str) -> DataFrame:
    return covariance.covariance_coverage(_t(spark, root, "fact_return_covariance"),
                                          _t(spark, root, "dim_security"))


def missing_covariance_pairs(spark: SparkSession, root: str) -> DataFrame:
    return covariance.missing_pairs(_t(spark, root, "fact_return_covariance"),
                                    scored_candidates(spark, root))


def affordable_candidates(spark: SparkSession, root: str) -> DataFrame:
    return scored_candidates(spark, root).drop("value_score")


# ---------------------------------------------------------------- graph

def _graph(spark, root, threshold=0.5):
    """Nodes and edges; the edges are written once, as most graph queries read them again."""
    cov = _t(spark, root, "fact_return_covariance")
    return graph.graph_nodes(cov), stored(graph.correlation_edges(cov, threshold), "edges")


def correlation_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.correlation_edges(_t(spark, root, "fact_return_covariance"))


def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return graph.degrees(nodes, edges)


def degree_centrality(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return graph.degree_centrality(nodes, edges)


def correlated_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return graph.neighbours(_graph(spark, root)[1])


def two_hop_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return graph.two_hop_neighbours(_graph(spark, root)[1])


def neighbours_per_sector(spark: SparkSession, root: str) -> DataFrame:
    return graph.neighbours_per_sector(_graph(spark, root)[1], _t(spark, root, "dim_security"))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return graph.connected_components(nodes, edges)


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return graph.graph_summary(nodes, edges, graph.connected_components(nodes, edges))


def eigenvector_centrality(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return graph.eigenvector_centrality(nodes, edges)


def communities(spark: SparkSession, root: str) -> DataFrame:
    """Greedy modularity communities per component, numbered by size, with modularity."""
    nodes, edges = _graph(spark, root)
    return graph.community_table(nodes, edges, graph.communities(nodes, edges))


def communities_local_moving(spark: SparkSession, root: str) -> DataFrame:
    """Communities by parallel local moves of names, then of whole communities, with modularity."""
    nodes, edges = _graph(spark, root)
    moved = graph.multilevel_communities(nodes, edges).withColumn(
        "method", F.lit("local_moving"))
    return graph.community_table(nodes, edges, moved)


# ---------------------------------------------------------------- construction

def _params(spark, root):
    return construct.mandate_params(_t(spark, root, "portfolio_mandates"))


def mandate_feasibility(spark: SparkSession, root: str) -> DataFrame:
    return construct.mandate_feasibility(scored_candidates(spark, root),
                                         _t(spark, root, "fact_return_covariance"),
                                         _t(spark, root, "portfolio_mandates"))


def optimal_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of every solvable mandate; the status of each is written beside them."""
    inputs = (scored_candidates(spark, root), _t(spark, root, "fact_return_covariance"),
              _t(spark, root, "portfolio_mandates"))
    status = stored(construct.mandate_feasibility(*inputs), "mandate-status")
    return construct.optimal_weights(*inputs, status)


# ---------------------------------------------------------------- tracking

# Tracking window of the trade feed and the instant used by position_as_of.
TRACK_FIRST_DAY = dt.date(2026, 6, 1)
TRACK_LAST_DAY = dt.date(2026, 11, 30)
AS_OF_INSTANT = dt.datetime(2026, 9, 30, 20, 0, 0, tzinfo=dt.timezone.utc)


def _holdings(spark, root):
    return _t(spark, root, "portfolio_holdings")


def _ticks(spark, root):
    """Valid distinct ticks of the whole feed (batch form of the ingest stream)."""
    return track.valid_ticks(track.resolve_ticks(_t(spark, root, "price_ticks"),
                                                 _t(spark, root, "dim_security")))


def realized_weights(spark: SparkSession, root: str) -> DataFrame:
    return track.realized_weights(_holdings(spark, root))


def portfolio_total(spark: SparkSession, root: str) -> DataFrame:
    return track.portfolio_total(_holdings(spark, root))


def sector_exposure(spark: SparkSession, root: str) -> DataFrame:
    return track.sector_exposure(_holdings(spark, root), _t(spark, root, "dim_security"))


def missing_prices(spark: SparkSession, root: str) -> DataFrame:
    return track.missing_prices(_holdings(spark, root), _t(spark, root, "fact_security_snapshot"))


def holdings_contract_report(spark: SparkSession, root: str) -> DataFrame:
    return track.holdings_contract_report(read_raw(spark, root, "portfolio_holdings"),
                                          _t(spark, root, "portfolio_mandates"),
                                          _t(spark, root, "dim_security"),
                                          _t(spark, root, "fact_security_snapshot"))


def latest_position_state(spark: SparkSession, root: str) -> DataFrame:
    return track.latest_position_state(_holdings(spark, root), _ticks(spark, root))


def position_as_of(spark: SparkSession, root: str) -> DataFrame:
    return track.position_as_of(_holdings(spark, root), _ticks(spark, root), AS_OF_INSTANT)


def plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return track.plan_vs_actual(_holdings(spark, root), _ticks(spark, root))


def unrealized_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return track.unrealized_by_sector(_holdings(spark, root), _ticks(spark, root),
                                      _t(spark, root, "dim_security"))


def portfolio_value_by_day(spark: SparkSession, root: str) -> DataFrame:
    return track.portfolio_value_by_day(_holdings(spark, root), _ticks(spark, root),
                                        TRACK_FIRST_DAY, TRACK_LAST_DAY)


def arrival_delay_by_day(spark: SparkSession, root: str) -> DataFrame:
    return track.arrival_delay_by_day(_t(spark, root, "price_ticks"))


# ---------------------------------------------------------------- streaming


# ---------------------------------------------------------------- jobs

def value_screen_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "screen")
    result = jobs.value_screen_job(spark, root, out, RUN_TS)
    return spark.read.parquet(result.tables["shortlist"]).select(
        *jobs.SHORTLIST_COLUMNS, "as_of_date")


def diversification_graph_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "graph")
    screened = jobs.value_screen_job(spark, root, out, RUN_TS)
    result = jobs.diversification_graph_job(spark, root, out, screened.tables["shortlist"])
    return spark.read.parquet(result.tables["metrics"]).select(
        "ticker", "community_id", "degree_centrality", "eigenvector_centrality")


def mandate_diversification(spark: SparkSession, root: str) -> DataFrame:
    """Write the edge and metrics tables of every mandate's graph and return the metrics."""
    out = scratch_path(spark, "mandate-graphs")
    tables = jobs.write_mandate_graphs(_shortlists(spark, root),
                                       _t(spark, root, "fact_return_covariance"),
                                       _t(spark, root, "portfolio_mandates"), out)
    return spark.read.parquet(tables["metrics"]).select("portfolio_id", "ticker", "community_id", "degree_centrality",
                          "eigenvector_centrality")


def portfolio_optimizer_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "optimizer")
    result = jobs.optimizer_job(spark, root, out, RUN_TS, scored_candidates(spark, root))
    return jobs.read_plan(spark, result.tables["recommendation"]).select(
        "portfolio_id", "ticker", "target_weight", "price", "shares", "dollar_amount",
        "weight", "leftover_cash", "source", "as_of_date")


def actuals_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "actuals")
    result = jobs.actuals_refresh_job(spark, root, out, RUN_TS)
    return spark.read.parquet(result.tables["actuals"]).select(
        "portfolio_id", "ticker", "shares", "purchase_price", "leftover_cash", "latest_price",
        "dollar_amount", "unrealized_return", "weight", "source", "as_of_date")


def orchestrated_run(spark: SparkSession, root: str) -> DataFrame:
    return jobs.orchestrated_run(spark, root, scratch_path(spark, "run"), RUN_TS)


def community_exposure(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    comms = graph.community_table(nodes, edges, graph.communities(nodes, edges))
    return graph.community_exposure(_holdings(spark, root), comms)


def rebalance_job(spark: SparkSession, root: str) -> DataFrame:
    """Share orders that turn every purchased portfolio into a new plan at its present value."""
    result = jobs.rebalance_job(spark, root, scratch_path(spark, "rebalance"), RUN_TS, _shortlists(spark, root))
    return spark.read.parquet(result.tables["orders"])


def mandate_errors(spark: SparkSession, root: str) -> DataFrame:
    """Why mandates got no portfolio; the portfolios of all others are written."""
    result = jobs.optimizer_job(spark, root, scratch_path(spark, "optimizer"), RUN_TS,
                                scored_candidates(spark, root))
    return spark.read.parquet(result.tables["errors"]).select(
        "portfolio_id", "error", "tickers", "message")


def covariance_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise return statistics of every index universe, rebuilt from daily closes."""
    result = jobs.covariance_refresh_job(spark, root, scratch_path(spark, "covariance"))
    return spark.read.parquet(result.tables["covariance"])


def snapshot_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Price-based statistics of the snapshot, rebuilt from daily closes."""
    result = jobs.snapshot_refresh_job(spark, root, scratch_path(spark, "snapshot"))
    return spark.read.parquet(result.tables["snapshot"]).select(
        "ticker", "trading_days", "date_from", "date_to", "annualised_return",
        "annualised_volatility", "sharpe_ratio", "max_drawdown", "pe_ratio_ttm", "price_to_book")


def portfolio_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Return and risk of every purchased portfolio over the tracking window, and as planned."""
    ticks = stored(_ticks(spark, root), "valid-ticks")
    values = track.portfolio_value_by_day(_holdings(spark, root), ticks, TRACK_FIRST_DAY, TRACK_LAST_DAY)
    return track.portfolio_outcome(values, ticks.select("trade_day"), _holdings(spark, root),
                                   _t(spark, root, "fact_security_snapshot"),
                                   _t(spark, root, "fact_return_covariance"))


def performance_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each purchased portfolio against its index universe: effects of sector weights and of names."""
    return attribution.sector_attribution(
        track.daily_bars(_ticks(spark, root)), _t(spark, root, "dim_security"),
        _t(spark, root, "fact_security_snapshot"), _t(spark, root, "portfolio_mandates"), _holdings(spark, root))


def late_tick_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Every daily close that the late delivery of trades changes."""
    result = jobs.late_tick_backfill_job(spark, root, scratch_path(spark, "late-ticks"))
    return spark.read.parquet(result.tables["changes"])


def tick_stream_lag(spark: SparkSession, root: str) -> DataFrame:
    """What each arrival day of the trade feed brought: rows, clean and bad ticks, revised days."""
    result = jobs.tick_lag_job(spark, root, scratch_path(spark, "tick-lag"))
    return arrivals.day_figures(spark, result.tables["figures"])


def screen_sink_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """What the value screen's tables hold after a usual run and after one without a shortlist."""
    return jobs.screen_roundtrip(spark, root, scratch_path(spark, "roundtrip"), RUN_TS,
                                 {"default": 0.5, "empty": 1.01})
