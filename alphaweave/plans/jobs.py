"""The four portfolio jobs and their orchestration.

1. value screen: score the universe, write it, write the stamped shortlist;
2. diversification graph: centralities and communities of the shortlist;
3. optimizer: capped max-Sharpe weights and whole-share orders per mandate;
4. actuals refresh: re-price frozen positions and append dated actuals.

Jobs read inputs from one folder and write tables below another; both are
arguments.  Jobs communicate only through the tables they write.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaweave.operators import construct, contracts, graph, rebalance, returns, screen, track
from alphaweave.operators.covariance import pair_correlations, restrict_to
from alphaweave.plans import history
from alphaweave.session import stored
from alphaweave.sources.tables import read_table
from alphaweave.streaming import arrivals, ticks

SHORTLIST_COLUMNS = ("ticker", "sector", "industry", "market_index", "pe_ratio_ttm",
                     "price_to_book", "return_on_equity", "eps_ttm", "annualised_return",
                     "value_score")

RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("target_weight", T.DoubleType()), T.StructField("price", T.DoubleType()),
    T.StructField("shares", T.LongType()), T.StructField("dollar_amount", T.DoubleType()),
    T.StructField("weight", T.DoubleType()), T.StructField("leftover_cash", T.DoubleType()),
    T.StructField("source", T.StringType()), T.StructField("as_of_date", T.TimestampType()),
])


class RunFailed(RuntimeError):
    """A step of an orchestrated run failed; the steps after it did not run."""


@dataclass
class JobResult:
    name: str
    tables: dict[str, str] = field(default_factory=dict)
    counts: dict[str, object] = field(default_factory=dict)


def _overwrite(df: DataFrame, path: str) -> None:
    """Replace a table; an empty frame still writes its schema."""
    df.write.mode("overwrite").parquet(path)


def _run_stamp(run_ts: dt.datetime) -> str:
    return run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")


def value_screen_job(spark: SparkSession, inputs: str, out: str, run_ts: dt.datetime,
                     min_score: float = 0.5, top_n: int = 40) -> JobResult:
    dim = read_table(spark, inputs, "dim_security")
    snap = read_table(spark, inputs, "fact_security_snapshot")
    master = screen.security_master(dim, snap, validate=True)
    scored = screen.value_scores(master).checkpoint(eager=True)
    obs = Observation("scored")
    universe = scored.observe(obs, F.count(F.lit(1)).alias("joined"),
                              F.count("value_score").alias("scored"))
    _overwrite(universe, f"{out}/scored_universe")
    short = (screen.value_shortlist(scored, min_score, top_n)
             .select(*SHORTLIST_COLUMNS)
             .withColumn("as_of_date", F.lit(run_ts).cast("timestamp")))
    short_obs = Observation("short")
    _overwrite(short.observe(short_obs, F.count(F.lit(1)).alias("shortlisted")),
               f"{out}/value_shortlist")
    # Both counts come from the files' footers.
    counts = {"securities_read": dim.count(), "snapshots_read": snap.count(),
              **obs.get, **short_obs.get}
    return JobResult("value_screen", {"universe": f"{out}/scored_universe",
                                      "shortlist": f"{out}/value_shortlist"}, counts)


METRICS_SCHEMA = ("ticker string, community_id bigint, degree_centrality double, "
                  "eigenvector_centrality double")
EDGES_SCHEMA = "ticker_a string, ticker_b string, weight double, correlation double"


def graph_metrics_for(shortlist: DataFrame, cov: DataFrame, threshold: float = 0.5):
    """Centralities, communities and edges of one shortlist's correlation graph.

    A shortlist is bounded by its size limit, so the whole graph is solved
    in one task; the edges come from the pair table restricted to it.
    """
    nodes = shortlist.select("ticker").distinct().withColumn("_g", F.lit(0))
    pairs = pair_correlations(restrict_to(cov, nodes.select("ticker")))
    edges = graph.strong_edges(pairs, threshold).select(
        "ticker_a", "ticker_b", "weight", "correlation")
    metrics = graph.bounded_graph_metrics(nodes, edges.withColumn("_g", F.lit(0)), ["_g"])
    return metrics.drop("_g"), edges


def diversification_graph_job(spark: SparkSession, inputs: str, out: str,
                              shortlist_path: str, threshold: float = 0.5) -> JobResult:
    shortlist = spark.read.parquet(shortlist_path)
    cov = read_table(spark, inputs, "fact_return_covariance")
    metrics, edges = graph_metrics_for(shortlist, cov, threshold)
    metrics = metrics.checkpoint(eager=True)
    edges = edges.checkpoint(eager=True)
    _overwrite(metrics.orderBy("community_id", F.col("eigenvector_centrality").desc()),
               f"{out}/diversification_metrics")
    _overwrite(edges, f"{out}/correlation_edges")
    summary = metrics.agg(F.count(F.lit(1)).alias("nodes"),
                          F.countDistinct("community_id").alias("communities")).first()
    counts = {"nodes": summary["nodes"], "edges": edges.count(),
              "communities": summary["communities"]}
    return JobResult("diversification_graph",
                     {"metrics": f"{out}/diversification_metrics",
                      "edges": f"{out}/correlation_edges"}, counts)


def write_mandate_graphs(shortlists: DataFrame, cov: DataFrame, mandates: DataFrame,
                         out: str) -> dict[str, str]:
    """Per mandate, write the edges and the graph metrics of its shortlist at its own threshold.

    Returns the folders of both tables, which are keyed by ``portfolio_id``.
    """
    spark = shortlists.sparkSession
    tables = {"edges": f"{out}/mandate_edges", "metrics": f"{out}/mandate_metrics"}
    params = screen.with_mandate_defaults(mandates).select("portfolio_id", "correlation_threshold")
    pairs = pair_correlations(restrict_to(cov, shortlists.select("ticker")))
    a = shortlists.select("portfolio_id", F.col("ticker").alias("ticker_a"))
    b = shortlists.select("portfolio_id", F.col("ticker").alias("ticker_b"))
    # A shortlist is short, so its own pairs are few: they meet the pair table on both ends.
    wanted = a.join(b, "portfolio_id").where("ticker_a < ticker_b").join(params, "portfolio_id")
    edges = graph.strong_edges(pairs.join(wanted, ["ticker_a", "ticker_b"]),
                               F.col("correlation_threshold"))
    _overwrite(edges.select("portfolio_id", "ticker_a", "ticker_b", "weight", "correlation"),
               tables["edges"])
    _overwrite(graph.bounded_graph_metrics(shortlists.select("portfolio_id", "ticker"),
                                           spark.read.parquet(tables["edges"]),
                                           ["portfolio_id"]), tables["metrics"])
    return tables


def optimizer_job(spark: SparkSession, inputs: str, out: str, run_ts: dt.datetime,
                  candidates: DataFrame, exclude: DataFrame | None = None,
                  mandates: DataFrame | None = None) -> JobResult:
    """Weights, whole-share orders and statuses for every mandate.

    Plans are written partitioned by run, so a rerun replaces only its own
    run and never a plan written (and possibly purchased) earlier.
    ``exclude`` lists portfolio ids whose plan is frozen and must not be
    re-planned. ``mandates`` are by default those of the inputs. A mandate that cannot be met does not stop the others: the table ``errors``
    says why it has no portfolio.
    """
    cov = read_table(spark, inputs, "fact_return_covariance")
    if mandates is None:
        mandates = read_table(spark, inputs, "portfolio_mandates")
    if exclude is not None:
        candidates = candidates.join(exclude, "portfolio_id", "left_anti")
        mandates = mandates.join(exclude, "portfolio_id", "left_anti")
    status = construct.mandate_feasibility(candidates, cov, mandates).checkpoint(eager=True)
    weights = construct.optimal_weights(candidates, cov, mandates, status)
    targets = stored(weights.join(candidates.select("portfolio_id", "ticker", "price"),
                                  ["portfolio_id", "ticker"], "left")
                     .withColumnRenamed("weight", "target_weight"), "targets")
    status = construct.final_status(status, targets).checkpoint(eager=True)
    params = construct.mandate_params(mandates)
    met = targets.join(status.where("status = 'ok'"), "portfolio_id", "left_semi")
    orders = construct.share_allocation(construct.floor_allocation(met, params))
    plan = recommendation_rows(orders, run_ts)
    stamp = _run_stamp(run_ts)
    (plan.withColumn("run_id", F.lit(stamp)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
     .parquet(f"{out}/portfolio_recommendation"))
    _overwrite(status.withColumn("as_of_date", F.lit(run_ts).cast("timestamp")),
               f"{out}/portfolio_status/run_id={stamp}")
    errors = f"{out}/portfolio_errors/run_id={stamp}"
    _overwrite(construct.mandate_errors(status, candidates, cov, targets), errors)
    counts = {r["status"]: r["n"] for r in
              status.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    return JobResult("optimizer", {"recommendation": f"{out}/portfolio_recommendation",
                                   "status": f"{out}/portfolio_status",
                                   "errors": f"{out}/portfolio_errors"}, counts)


def read_plan(spark: SparkSession, path: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Recommended orders of one run, or of all; no rows where no mandate could be met."""
    schema = T.StructType([*RECOMMENDATION_SCHEMA, T.StructField("run_id", T.StringType())])
    plan = spark.read.schema(schema).parquet(path)
    if run_ts is not None:
        plan = plan.where(F.col("run_id") == _run_stamp(run_ts))
    return plan.drop("run_id")


def recommendation_rows(orders: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Order rows with realised weight over the portfolio's money, stamped with the run."""
    totals = orders.groupBy("portfolio_id").agg(
        (F.sum("dollar_amount") + F.max("leftover_cash")).alias("_total"))
    return (orders.join(totals, "portfolio_id")
            .select("portfolio_id", "ticker", "target_weight", "price", "shares",
                    "dollar_amount", (F.col("dollar_amount") / F.col("_total")).alias("weight"),
                    "leftover_cash", F.lit("recommendation").alias("source"),
                    F.lit(run_ts).cast("timestamp").alias("as_of_date")))


def actuals_refresh_job(spark: SparkSession, inputs: str, out: str, run_ts: dt.datetime,
                        holdings: DataFrame | None = None) -> JobResult:
    """Append today's re-priced actuals; a rerun on the same UTC day replaces that day.

    The table ``totals`` beside them has each portfolio's total value per run.

    ``holdings`` are the positions to price, by default the purchased ones of the inputs.
    """
    if holdings is None:
        holdings = read_table(spark, inputs, "portfolio_holdings")
    snap = read_table(spark, inputs, "fact_security_snapshot")
    actuals = track.reprice_positions(holdings, snap, run_ts).checkpoint(eager=True)
    tables = history.append_actuals(actuals, out)
    counts = {"rows": actuals.count(),
              "portfolios": actuals.select("portfolio_id").distinct().count()}
    return JobResult("actuals_refresh", tables, counts)


def orchestrated_run(spark: SparkSession, inputs: str, out: str, run_ts: dt.datetime,
                     purchased: bool | None = None) -> DataFrame:
    """Run the jobs in order, each only after the previous one succeeded.

    Before purchase the chain is contract gate, value screen, graph,
    optimizer, actuals refresh.  After purchase (recommended positions exist,
    or ``purchased`` is set) plans are frozen and only the contract gate and
    the actuals refresh run; until then the actuals price the plan that this
    run has made.  Returns the run log, one row per step; a step that fails
    ends the run with ``RunFailed``.
    """
    log: list[tuple[str, str, str, float]] = []

    def step(name, fn):
        start = time.time()
        try:
            result = fn()
        except Exception as exc:
            done = ", ".join(entry[0] for entry in log) or "none"
            raise RunFailed(f"step {name} failed after these steps: {done}") from exc
        log.append((name, "ok", repr(result.counts), time.time() - start))
        return result

    if purchased is None:
        holdings = read_table(spark, inputs, "portfolio_holdings")
        purchased = not holdings.where(F.col("source") == "recommendation").isEmpty()

    def gate():
        report = contracts.gold_contract_report(
            spark.read.parquet(f"{inputs}/dim_security.parquet"),
            spark.read.parquet(f"{inputs}/fact_security_snapshot.parquet"),
            spark.read.parquet(f"{inputs}/fact_return_covariance.parquet"))
        contracts.require_clean_report(report)
        return JobResult("contract_gate", counts={"checks": 10})

    chain = [("contract_gate", gate)]
    if not purchased:
        state: dict[str, JobResult] = {}

        def screen_step():
            state["screen"] = value_screen_job(spark, inputs, out, run_ts)
            return state["screen"]

        def graph_step():
            return diversification_graph_job(spark, inputs, out,
                                             state["screen"].tables["shortlist"])

        def optimize_step():
            scored = spark.read.parquet(state["screen"].tables["universe"])
            mandates = read_table(spark, inputs, "portfolio_mandates")
            shortlists = screen.mandate_shortlists(scored, mandates).checkpoint(eager=True)
            cands = construct.affordable_candidates(
                shortlists, read_table(spark, inputs, "fact_security_snapshot"),
                mandates).checkpoint(eager=True)
            state["plan"] = optimizer_job(spark, inputs, out, run_ts, cands)
            return state["plan"]

        chain += [("value_screen", screen_step), ("diversification_graph", graph_step),
                  ("optimizer", optimize_step)]

    def actuals_step():
        plan = None if purchased else read_plan(
            spark, state["plan"].tables["recommendation"], run_ts)
        return actuals_refresh_job(spark, inputs, out, run_ts, plan)

    chain.append(("actuals_refresh", actuals_step))
    for name, fn in chain:
        step(name, fn)
    return spark.createDataFrame(log, "step string, status string, detail string, seconds double")


def history_job(spark: SparkSession, inputs: str, out: str,
                holdings: DataFrame | None = None) -> JobResult:
    """One refresh run per snapshot delivery, appended to the track record.

    ``holdings`` are the positions to price, by default the purchased ones of the inputs.
    """
    if holdings is None:
        holdings = read_table(spark, inputs, "portfolio_holdings")
    rows = stored(track.reprice_runs(
        holdings, read_table(spark, inputs, "snapshot_deliveries")), "repriced")
    return JobResult("track_record", history.append_actuals(rows, out))


def plan_to_actuals_job(spark: SparkSession, inputs: str, out: str, run_ts: dt.datetime,
                        candidates: DataFrame) -> JobResult:
    """Write every mandate's plan, take it as bought and track it through all deliveries.

    The refresh runs read the written plan and never change it. If writing it fails, none runs.
    """
    plan = optimizer_job(spark, inputs, out, run_ts, candidates)
    # Bought before the first delivery, whatever the time of the run.
    bought = read_plan(spark, plan.tables["recommendation"], run_ts).withColumn(
        "as_of_date", F.timestamp_seconds(F.lit(0)))
    tracked = history_job(spark, inputs, out, bought)
    return JobResult("plan_to_actuals", plan.tables | tracked.tables, plan.counts)


def rebalance_job(spark: SparkSession, inputs: str, out: str, run_ts: dt.datetime,
                  shortlists: DataFrame) -> JobResult:
    """Plan every purchased portfolio anew at its present value and write the orders that get it there.

    The new plan lies in a folder of its own: the frozen plan and its track record stay as they are.
    """
    holdings = read_table(spark, inputs, "portfolio_holdings")
    snapshot = read_table(spark, inputs, "fact_security_snapshot")
    held = stored(rebalance.held_shares(holdings, snapshot), "held")
    values = stored(rebalance.present_value(holdings, held), "values")
    mandates = stored(read_table(spark, inputs, "portfolio_mandates").drop("budget").join(
        values.select("portfolio_id", F.col("value").alias("budget")), "portfolio_id"), "mandates")
    candidates = stored(construct.affordable_candidates(shortlists, snapshot, mandates), "candidates")
    plan = optimizer_job(spark, inputs, f"{out}/rebalance", run_ts, candidates, mandates=mandates)
    orders = f"{out}/rebalance/orders/run_id={_run_stamp(run_ts)}"
    _overwrite(rebalance.share_orders(
        held, values, read_plan(spark, plan.tables["recommendation"], run_ts)), orders)
    return JobResult("rebalance", plan.tables | {"orders": orders}, plan.counts)


def closes_of(spark: SparkSession, inputs: str) -> DataFrame:
    """Daily bars of the whole tick feed."""
    return track.daily_bars(track.valid_ticks(track.resolve_ticks(
        read_table(spark, inputs, "price_ticks"), read_table(spark, inputs, "dim_security"))))


def covariance_refresh_job(spark: SparkSession, inputs: str, out: str) -> JobResult:
    """Write a covariance table built from daily closes; the delivered one stays as it is."""
    closes = stored(closes_of(spark, inputs).select("ticker", "trade_day", "close_price"), "closes")
    path = f"{out}/return_covariance"
    _overwrite(returns.return_covariance(closes, read_table(spark, inputs, "dim_security")), path)
    return JobResult("covariance_refresh", {"covariance": path})


def snapshot_refresh_job(spark: SparkSession, inputs: str, out: str) -> JobResult:
    """Write the snapshot with price-based statistics from daily closes, all columns kept."""
    closes = stored(closes_of(spark, inputs).select("ticker", "trade_day", "close_price"), "closes")
    path = f"{out}/security_snapshot"
    _overwrite(returns.refreshed_statistics(
        closes, read_table(spark, inputs, "fact_security_snapshot")), path)
    return JobResult("snapshot_refresh", {"snapshot": path})


def changed_closes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily bars that are new, gone or different, with close and ticks of both sides."""
    keys = ["ticker", "trade_day"]
    values = [c for c in before.columns if c not in keys]
    old = before.select(*keys, F.struct(*values).alias("old"))
    new = after.select(*keys, F.struct(*values).alias("new"))
    return old.join(new, keys, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, F.col("old.close_price").alias("close_before"), F.col("new.close_price").alias("close_after"),
        F.col("old.ticks").alias("ticks_before"), F.col("new.ticks").alias("ticks_after"))


def late_tick_backfill_job(spark: SparkSession, inputs: str, out: str) -> JobResult:
    """Take in a late delivery after all days were closed, and write what it changed.

    Both deliveries pass through the steps of the ingest stream: only the trade days that the
    late one names are rewritten, and its invalid ticks go to quarantine.
    """
    known = read_table(spark, inputs, "dim_security").select("ticker").distinct()
    tables, path = ticks.TickTables(f"{out}/ticks"), f"{out}/changed_closes"
    ticks.process_batch(spark, read_table(spark, inputs, "price_ticks"), 0, tables, known, None)
    before = stored(tables.daily_bars(spark), "closes-before")
    ticks.process_batch(spark, read_table(spark, inputs, "price_ticks_late"), 1, tables, known, None)
    _overwrite(changed_closes(before, tables.daily_bars(spark)), path)
    return JobResult("late_tick_backfill", {"changes": path, "closes": tables.bars})


def tick_lag_job(spark: SparkSession, inputs: str, out: str) -> JobResult:
    """Stream both deliveries of trades, one arrival day per batch, and keep each day's figures."""
    feed = read_table(spark, inputs, "price_ticks").unionByName(read_table(spark, inputs, "price_ticks_late"))
    days = arrivals.split_by_arrival(feed, f"{out}/days")
    stream = arrivals.start_arrival_stream(spark, f"{out}/arrived", out, read_table(spark, inputs, "dim_security"),
                                           partitions=arrivals.state_partitions(spark, feed.count()))
    try:
        for day in days:
            arrivals.hand_over(spark, day, f"{out}/arrived")
            stream.processAllAvailable()
    finally:
        stream.stop()
    return JobResult("tick_lag", {"figures": out})


def screen_roundtrip(spark: SparkSession, inputs: str, out: str, run_ts: dt.datetime,
                     floors: dict[str, float]) -> DataFrame:
    """Run the value screen once per score floor into the same tables and read both back.

    One row per run and table: its rows, its columns with their types, how many values are
    filled, and the sum of the scores.
    """
    found = None
    for run, floor in floors.items():
        result = value_screen_job(spark, inputs, out, run_ts, min_score=floor)
        for name, place in (("scored_universe", "universe"), ("shortlist", "shortlist")):
            table = spark.read.parquet(result.tables[place])
            if place == "universe":
                table = table.drop("sector_size", "pe_score", "pb_score", "roe_score")
            columns = sorted(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)
            filled = sum((F.count(c) for c in table.columns), F.lit(0))
            # The next run replaces the table, so its figures are written first.
            row = stored(table.agg(F.count(F.lit(1)).alias("rows"), filled.alias("filled_values"), F.coalesce(
                F.sum("value_score"), F.lit(0.0)).alias("score_sum")).select(
                F.lit(run).alias("run"), F.lit(name).alias("table_name"), "rows",
                F.array(*map(F.lit, columns)).alias("columns"), "filled_values", "score_sum"), "roundtrip")
            found = row if found is None else found.union(row)
    return found
