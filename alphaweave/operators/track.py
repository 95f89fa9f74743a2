"""Position tracking: frozen plans re-priced from snapshots or trades.

Shares and cash are frozen at purchase.  Re-pricing only attaches a price
and recomputes amounts, returns and weights.  A portfolio's cash is taken
once per portfolio (the largest value if its rows disagree), never summed.
Trades come from the raw tick feed after :func:`resolve_ticks`: one row
per tick_id from its earliest-arriving delivery, with a validity reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaweave.functions.days import utc_day
from alphaweave.operators.model import recommended_holdings
from alphaweave.operators.screen import implied_price

TICK_FIELDS = ("ticker", "ts", "price", "size", "venue", "ingested_at")


def portfolio_cash(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("portfolio_id").agg(F.max("leftover_cash").alias("cash"))


def _weights(df: DataFrame, amount: str, cash: DataFrame, out: str) -> DataFrame:
    """amount / (portfolio's sum of non-null amounts + its cash)."""
    totals = df.groupBy("portfolio_id").agg(F.sum(amount).alias(f"_sum_{out}"))
    j = df.join(totals, "portfolio_id").join(cash, "portfolio_id", "left")
    denom = F.coalesce(F.col(f"_sum_{out}"), F.lit(0.0)) + F.col("cash")
    return j.withColumn(out, F.try_divide(F.col(amount), denom)).drop(f"_sum_{out}", "cash")


def realized_weights(holdings: DataFrame) -> DataFrame:
    held = recommended_holdings(holdings).withColumn(
        "dollar_amount", F.col("shares") * F.col("price"))
    out = _weights(held, "dollar_amount", portfolio_cash(held), "weight")
    return out.select("portfolio_id", "ticker", "shares", "price", "target_weight",
                      "dollar_amount", "weight")


def portfolio_total(holdings: DataFrame) -> DataFrame:
    held = recommended_holdings(holdings)
    agg = held.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("shares") * F.col("price")).alias("invested"),
        F.max("leftover_cash").alias("leftover_cash"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced"))
    return agg.select("portfolio_id", "positions", "invested", "leftover_cash",
                      (F.coalesce(F.col("invested"), F.lit(0.0)) + F.col("leftover_cash"))
                      .alias("total"), "unpriced")


def sector_exposure(holdings: DataFrame, dim: DataFrame) -> DataFrame:
    held = recommended_holdings(holdings).join(dim.select("ticker", "sector"), "ticker", "left")
    return held.groupBy("portfolio_id", "sector").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("target_weight").alias("target_weight"),
        F.sum(F.col("shares") * F.col("price")).alias("cost"))


def missing_prices(holdings: DataFrame, snapshot: DataFrame) -> DataFrame:
    held = recommended_holdings(holdings).select("portfolio_id", "ticker").distinct()
    prices = snapshot.select("ticker", implied_price().alias("_p"), F.lit(True).alias("_in"))
    j = held.join(prices, "ticker", "left").where(F.col("_p").isNull())
    return j.select("portfolio_id", "ticker",
                    F.when(F.col("_in").isNull(), "no_snapshot").otherwise("no_price")
                    .alias("reason"))


def holdings_contract_report(raw_holdings: DataFrame, mandates: DataFrame, dim: DataFrame,
                             snapshot: DataFrame) -> DataFrame:
    distinct_rows = (raw_holdings.groupBy(*raw_holdings.columns).agg(
        F.count(F.lit(1)).alias("_n")))
    per_pid = distinct_rows.groupBy("portfolio_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
        F.sum(F.when(F.col("price").isNull(), F.col("_n"))).alias("_unpriced"))
    cash = (raw_holdings.where(F.col("leftover_cash").isNotNull())
            .groupBy("portfolio_id").agg(F.countDistinct("leftover_cash").alias("cash_values")))
    tickers = raw_holdings.select("portfolio_id", "ticker").distinct()
    unknown = (tickers.join(dim.select("ticker"), "ticker", "left_anti")
               .groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("unknown_tickers")))
    nosnap = (tickers.join(snapshot.select("ticker"), "ticker", "left_anti")
              .groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("no_snapshot")))
    known = mandates.select("portfolio_id").distinct().withColumn("_known", F.lit(True))
    out = (per_pid.join(cash, "portfolio_id", "left").join(unknown, "portfolio_id", "left")
           .join(nosnap, "portfolio_id", "left").join(known, "portfolio_id", "left"))
    rep = (F.col("rows") - F.col("_distinct")).cast("bigint")
    cv = F.coalesce(F.col("cash_values"), F.lit(0)).cast("bigint")
    unp = F.coalesce(F.col("_unpriced"), F.lit(0)).cast("bigint")
    unk = F.coalesce(F.col("unknown_tickers"), F.lit(0)).cast("bigint")
    kn = F.coalesce(F.col("_known"), F.lit(False))
    return out.select("portfolio_id", "rows", rep.alias("repeated_rows"), cv.alias("cash_values"),
                      unp.alias("unpriced"), unk.alias("unknown_tickers"),
                      F.coalesce(F.col("no_snapshot"), F.lit(0)).cast("bigint").alias("no_snapshot"),
                      kn.alias("known_mandate"),
                      ((rep == 0) & (cv == 1) & (unp == 0) & (unk == 0) & kn).alias("ok"))


ACTUALS_COLUMNS = ("portfolio_id", "ticker", "shares", "purchase_price", "leftover_cash",
                   "latest_price", "dollar_amount", "unrealized_return", "weight", "source",
                   "as_of_date")


def reprice_positions(holdings: DataFrame, snapshot: DataFrame, run_ts) -> DataFrame:
    """Recommended positions at today's snapshot-implied prices, stamped ``run_ts``."""
    run = F.lit(run_ts).cast("timestamp")
    prices = snapshot.select("ticker", implied_price().alias("latest_price"))
    held = recommended_holdings(holdings).join(prices, "ticker", "left")
    return _repriced(held.withColumn("run", run)).select(*ACTUALS_COLUMNS)


def reprice_runs(holdings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Recommended positions at the prices of every snapshot delivery.

    Each delivery (``delivered_at``, ``ticker``, ``pe_ratio_ttm``, ``eps_ttm``) is one refresh run
    over the positions bought by the end of its UTC day. Of the runs of one day only the last
    is returned, as it would replace the others; a ticker that it lacks has no price. Where
    a delivery states a ticker more than once, the lowest price counts. Columns of
    ``holdings`` that a run does not compute are kept.
    """
    # One row per day of the calendar.
    runs = deliveries.groupBy(utc_day("delivered_at").alias("day")).agg(
        F.unix_micros(F.max("delivered_at")).alias("run"))
    last = F.array(*[F.struct(F.lit(r["day"]).alias("day"), F.timestamp_micros(F.lit(r["run"])).alias("run"))
                     for r in runs.orderBy("day").collect()])
    held = recommended_holdings(holdings)
    bought = utc_day("as_of_date")
    if not runs.take(1):
        held, last = held.limit(0), F.array(F.struct(
            F.lit(None).cast("date").alias("day"), F.lit(None).cast("timestamp").alias("run")))
    held = held.withColumn("run", F.explode(F.filter(last, lambda r: r["day"] >= bought))).withColumn(
        "run", F.col("run.run"))
    prices = deliveries.groupBy(F.col("delivered_at").alias("run"), "ticker").agg(
        F.min(implied_price()).alias("latest_price"))
    return _repriced(held.join(prices, ["run", "ticker"], "left"))


def _repriced(held: DataFrame) -> DataFrame:
    """Amounts, returns and weights of positions with ``latest_price``, per portfolio and run."""
    rows = held.drop("dollar_amount", "weight", "source", "as_of_date").withColumnsRenamed(
        {"price": "purchase_price", "run": "as_of_date"}).withColumn(
        "dollar_amount", F.col("shares") * F.col("latest_price"))
    keys = ["portfolio_id", "as_of_date"]
    totals = run_totals(rows).select(*keys, "total_value")
    ret = F.when(F.col("purchase_price") != 0, F.col("latest_price") / F.col("purchase_price") - 1)
    return rows.join(totals, keys).withColumns({
        "unrealized_return": ret, "weight": F.try_divide("dollar_amount", "total_value"),
        "source": F.lit("actual")}).drop("total_value")


def run_totals(rows: DataFrame) -> DataFrame:
    """Value of each portfolio in each run: priced positions, and its cash once."""
    keys = [c for c in ("refresh_day", "as_of_date") if c in rows.columns]
    return rows.groupBy("portfolio_id", *keys).agg(
        F.count(F.lit(1)).alias("positions"), F.count("dollar_amount").alias("priced"),
        (F.coalesce(F.sum("dollar_amount"), F.lit(0.0)) + F.max("leftover_cash")).alias("total_value"))


# ------------------------------------------------------------ ticks

def delivery_order():
    """Which delivery of a tick stands: earliest arrival, then smallest ts and price."""
    last = [part for c in ("price", "size", "venue", "ticker")
            for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.struct("ingested_at", "ts", *last)


def resolve_ticks(ticks: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per tick_id: its standing delivery, delivery count and validity.

    The deliveries of a tick are few, so they meet by tick_id before the aggregation: combining
    them beforehand would sort the whole feed once more. The order of deliveries holds all their
    fields, so its minimum is the standing one. The known-ticker check is a join with the distinct
    dimension tickers.
    """
    per_tick = ticks.repartition("tick_id").groupBy("tick_id").agg(
        F.min(delivery_order()).alias("r"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"))
    return _judged(per_tick.select("tick_id", *[F.col(f"r.{c}").alias(c) for c in TICK_FIELDS],
                                   "deliveries", "first_ingested_at"), dim)


def resolve_single_ticks(ticks: DataFrame, dim: DataFrame) -> DataFrame:
    """As :func:`resolve_ticks`, for ticks that were delivered once: each row stays where it is."""
    return _judged(ticks.select("tick_id", *TICK_FIELDS, F.lit(1).cast("bigint").alias("deliveries"),
                                F.col("ingested_at").alias("first_ingested_at")), dim)


def _judged(flat: DataFrame, dim: DataFrame) -> DataFrame:
    """Standing deliveries with the reason that makes them invalid, if any, and their trade day."""
    known = dim.select(F.col("ticker").alias("_known")).distinct()
    j = flat.join(known, flat["ticker"] == known["_known"], "left")
    reason = (F.when(F.col("ticker").isNull(), "null_ticker")
              .when(F.col("_known").isNull(), "unknown_ticker")
              .when(F.col("price").isNull() | (F.col("price") <= 0), "bad_price"))
    return j.select("tick_id", *TICK_FIELDS, "deliveries", "first_ingested_at",
                    reason.alias("reason"), utc_day("ts").alias("trade_day"))


def valid_ticks(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNull()).select(
        "tick_id", "ticker", "ts", "price", "size", "venue", "trade_day")


def quarantined_ticks(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select(
        "tick_id", "ticker", "ts", "price", "reason", "deliveries", "first_ingested_at")


def _latest_order():
    return F.struct(F.col("ts"), F.col("tick_id"))


def last_trade(ticks: DataFrame, before=None) -> DataFrame:
    """Per ticker, the latest valid tick (ties by larger tick_id), optionally with ts <= before.

    ``max_by`` aggregates map-side, so a ticker holding a large share of the
    feed is reduced in every partition before the shuffle.
    """
    t = ticks if before is None else ticks.where(F.col("ts") <= F.lit(before).cast("timestamp"))
    return t.groupBy("ticker").agg(
        F.max_by(F.struct("price", "ts"), _latest_order()).alias("_last")).select(
        "ticker", F.col("_last.price").alias("last_price"), F.col("_last.ts").alias("last_ts"))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, count and volume per ticker and trade day.

    Trades are ordered by time, then id. Both are packed into one number: unlike a pair, it lets
    Spark aggregate by hashing, without a sort of the whole feed.
    """
    order = F.unix_micros("ts").cast("decimal(38,0)") * F.lit(2 ** 32) * F.lit(2 ** 32) + F.col("tick_id")
    return ticks.withColumn("_order", order.cast("decimal(38,0)")).groupBy("ticker", "trade_day").agg(
        F.min_by("price", "_order").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "_order").alias("close_price"),
        F.max("ts").alias("close_ts"),
        F.count(F.lit(1)).cast("bigint").alias("ticks"),
        F.sum("size").cast("bigint").alias("volume"))


def latest_position_state(holdings: DataFrame, ticks: DataFrame) -> DataFrame:
    held = recommended_holdings(holdings)
    j = held.join(last_trade(ticks), "ticker", "left")
    return j.select("portfolio_id", "ticker", "shares", F.col("price").alias("purchase_price"),
                    "target_weight", "last_price", "last_ts",
                    (F.col("shares") * F.col("last_price")).alias("dollar_amount"))


def position_as_of(holdings: DataFrame, ticks: DataFrame, instant) -> DataFrame:
    held = recommended_holdings(holdings)
    j = held.join(last_trade(ticks, instant), "ticker", "left")
    return j.select("portfolio_id", "ticker", "shares", F.col("last_price").alias("price_as_of"),
                    F.col("last_ts").alias("price_ts"),
                    (F.col("shares") * F.col("last_price")).alias("dollar_amount"))


def plan_vs_actual(holdings: DataFrame, ticks: DataFrame) -> DataFrame:
    held = recommended_holdings(holdings)
    cash = portfolio_cash(held)
    j = (held.join(last_trade(ticks), "ticker", "left")
         .withColumn("last_price", F.coalesce(F.col("last_price"), F.col("price")))
         .withColumn("current_value", F.col("shares") * F.col("last_price"))
         .withColumn("cost", F.col("shares") * F.col("price")))
    j = _weights(j, "current_value", cash, "current_weight")
    j = _weights(j, "cost", cash, "purchase_weight")
    ret = F.when(F.col("price").isNotNull() & (F.col("price") != 0),
                 F.col("last_price") / F.col("price") - 1)
    return j.select("portfolio_id", "ticker", "target_weight", "purchase_weight",
                    "current_weight", (F.col("current_weight") - F.col("target_weight"))
                    .alias("drift"), ret.alias("unrealized_return"))


def unrealized_by_sector(holdings: DataFrame, ticks: DataFrame, dim: DataFrame) -> DataFrame:
    held = (recommended_holdings(holdings).where(F.col("price").isNotNull())
            .join(last_trade(ticks), "ticker", "inner")
            .join(dim.select("ticker", "sector"), "ticker", "left"))
    agg = held.groupBy("sector").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("shares") * F.col("price")).alias("cost"),
        F.sum(F.col("shares") * F.col("last_price")).alias("value"))
    return agg.withColumn("unrealized_return",
                          F.when(F.col("cost") != 0, F.col("value") / F.col("cost") - 1))


def portfolio_value_by_day(holdings: DataFrame, ticks: DataFrame, first_day: dt.date,
                           last_day: dt.date) -> DataFrame:
    """Each portfolio's value per day, marked to the latest trade known by the day's end.

    Day closes are reduced per (ticker, day) first; a held ticker's mark for
    every day is the last close on or before it (a forward fill over a
    ticker's days, a window bounded by the tracking span).
    """
    held = recommended_holdings(holdings)
    names = held.select("ticker").distinct()
    # What was traded before the span marks its first day.
    day = F.greatest(F.col("trade_day"), F.lit(first_day)).alias("trade_day")
    closes = (ticks.join(names, "ticker", "left_semi")
              .groupBy("ticker", day)
              .agg(F.max_by("price", _latest_order()).alias("close")))
    # Every held ticker on every day of the span.
    grid = names.withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    marks = (grid.join(closes, (grid["ticker"] == closes["ticker"])
                       & (grid["day"] == closes["trade_day"]), "left")
             .select(grid["ticker"], "day", "close")
             .withColumn("mark", F.last("close", ignorenulls=True).over(
                 Window.partitionBy("ticker").orderBy("day")
                 .rowsBetween(Window.unboundedPreceding, 0))))
    start = held.groupBy("portfolio_id").agg(utc_day(F.min("as_of_date")).alias("start"))
    rows = (held.join(start, "portfolio_id").join(marks, "ticker")
            .where(F.col("day") >= F.col("start")))
    value = F.coalesce(F.col("mark"), F.col("price"))
    cash = portfolio_cash(held)
    agg = rows.groupBy("portfolio_id", "day").agg(
        F.sum(F.col("shares") * value).alias("invested_value"),
        F.count(F.when(F.col("mark").isNotNull(), 1)).cast("bigint").alias("marked"))
    return (agg.join(cash, "portfolio_id", "left")
            .select("portfolio_id", "day", F.coalesce(F.col("invested_value"), F.lit(0.0))
                    .alias("invested_value"), F.col("cash").alias("leftover_cash"),
                    (F.coalesce(F.col("invested_value"), F.lit(0.0)) + F.col("cash"))
                    .alias("total_value"), "marked"))


def arrival_delay_by_day(ticks: DataFrame) -> DataFrame:
    order = F.struct(F.col("ingested_at"), F.col("ts"))
    per_tick = ticks.groupBy("tick_id").agg(
        F.min_by(F.struct("ts", "ingested_at"), order).alias("r"),
        F.count(F.lit(1)).alias("n"))
    t = per_tick.select("tick_id", F.col("r.ts").alias("ts"),
                        F.col("r.ingested_at").alias("first"), "n",
                        utc_day("r.ts").alias("trade_day"))
    delay = (F.unix_micros("first") - F.unix_micros("ts")) / 1e6
    return t.groupBy("trade_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("ticks"),
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.when(F.col("n") > 1, 1)).cast("bigint").alias("redelivered"),
        F.count(F.when(delay > 3600, 1)).cast("bigint").alias("late_1h"),
        F.count(F.when(utc_day("first") > F.col("trade_day"), 1)).cast("bigint")
        .alias("next_day_arrivals"),
        F.max(delay).alias("max_delay_seconds"))


def portfolio_outcome(values: DataFrame, trade_days: DataFrame, holdings: DataFrame,
                      snapshot: DataFrame, cov: DataFrame) -> DataFrame:
    """What each purchased portfolio returned and risked, next to what its plan promised.

    ``values`` are those of :func:`portfolio_value_by_day`; only days in ``trade_days`` count.
    """
    from alphaweave.operators.construct import candidate_pairs
    days = Window.partitionBy("portfolio_id").orderBy("day")
    path = (values.where("total_value is not null").join(
        trade_days.select(F.col("trade_day").alias("day")).distinct(), "day", "left_semi")
        .withColumns({"change": F.try_divide("total_value", F.lag("total_value").over(days)) - 1,
                      "fall": F.try_divide("total_value", F.max("total_value").over(days)) - 1}))
    real = path.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("trade_days"),
        F.min_by("total_value", "day").alias("start_value"), F.max_by("total_value", "day").alias("end_value"),
        (F.stddev_samp("change") * F.sqrt(F.lit(252.0))).alias("realized_volatility"),
        F.min("fall").alias("max_drawdown"))

    held = recommended_holdings(holdings).join(
        snapshot.select("ticker", "annualised_return"), "ticker", "left")
    both = F.col("target_weight").isNotNull() & F.col("annualised_return").isNotNull()
    promised = held.groupBy("portfolio_id").agg(
        F.try_divide(F.sum(F.when(both, F.col("target_weight") * F.col("annualised_return"))),
                     F.sum(F.when(both, F.col("target_weight")))).alias("planned_return"))
    # Rows of one ticker add up: the variance is the same as over the single rows.
    names = held.groupBy("portfolio_id", "ticker").agg(
        F.when(F.count("target_weight") == F.count(F.lit(1)), F.sum("target_weight")).alias("w"))
    of = names.select("portfolio_id", F.col("ticker").alias("x"), F.col("w").alias("wx"))
    terms = candidate_pairs(cov, names).join(of, ["portfolio_id", "x"]).join(
        of.withColumnsRenamed({"x": "y", "wx": "wy"}), ["portfolio_id", "y"])
    term = F.col("wx") * F.col("wy") * F.col("c") * F.when(F.col("x") == F.col("y"), 1).otherwise(2)
    variance = terms.groupBy("portfolio_id").agg(
        F.when(F.count(term) == F.count(F.lit(1)), F.sum(term)).alias("_variance"))
    return real.join(promised, "portfolio_id", "left").join(variance, "portfolio_id", "left").select(
        "portfolio_id", "trade_days", "start_value", "end_value",
        (F.try_divide("end_value", "start_value") - 1).alias("period_return"),
        "realized_volatility", "max_drawdown", "planned_return",
        F.when(F.col("_variance") >= 0, F.sqrt("_variance")).alias("planned_volatility"))
