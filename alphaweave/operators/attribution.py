"""Why a portfolio did better or worse than its universe: its sector weights and its choice of names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaweave.operators.model import recommended_holdings


def close_to_close(bars: DataFrame) -> DataFrame:
    """Return of every ticker from its first daily close to its last."""
    ends = bars.groupBy("ticker").agg(F.min_by("close_price", "trade_day").alias("_first"),
                                      F.max_by("close_price", "trade_day").alias("_last"))
    return ends.select("ticker", (F.try_divide("_last", "_first") - 1).alias("r")).where("r is not null")


def _sums(rows: DataFrame, keys: list[str], side: str) -> DataFrame:
    """Weight and weighted return of one side per ``keys``."""
    return rows.where("w > 0").groupBy(*keys).agg(
        F.sum("w").alias(f"{side}_w"), F.sum(F.col("w") * F.col("r")).alias(f"{side}_wr"))


def sector_attribution(bars: DataFrame, dim: DataFrame, snapshot: DataFrame, mandates: DataFrame,
                       holdings: DataFrame) -> DataFrame:
    """Per portfolio and sector, the effect of its weight and of the names chosen there.

    Portfolios are weighted by what their positions cost, universes by market value. A universe is
    summed once per sector however many mandates share it; a mandate without an index is compared
    with all securities. The effects of a portfolio add up to its return above its universe's.
    Portfolios without a mandate, and those with no weight on either side, have no rows.
    """
    sectors = dim.select("ticker", "sector", "market_index").join(close_to_close(bars), "ticker")
    bought = recommended_holdings(holdings).select(
        "portfolio_id", "ticker", (F.col("shares") * F.col("price")).alias("w")).where("w > 0")
    own = _sums(bought.join(sectors, "ticker"), ["portfolio_id", "sector"], "p")

    # The universe of an index is a list of that one name, the universe of all securities an empty one.
    index, everything = F.array_compact(F.array("market_index")), F.array().cast("array<string>")
    valued = sectors.join(snapshot.select("ticker", F.col("market_cap").cast("double").alias("w")), "ticker")
    universes = _sums(valued.withColumn("universe", F.explode(F.array_distinct(F.array(index, everything)))),
                      ["universe", "sector"], "u")
    others = mandates.select("portfolio_id", index.alias("universe")).join(universes, "universe").drop("universe")

    rows = own.unionByName(others, allowMissingColumns=True).groupBy("portfolio_id", "sector").agg(
        *[F.sum(c).alias(c) for c in ("p_w", "p_wr", "u_w", "u_wr")])
    whole = Window.partitionBy("portfolio_id")
    rows = rows.withColumns({"_p": F.sum("p_w").over(whole), "_u": F.sum("u_w").over(whole),
                             "_b": F.sum("u_wr").over(whole)}).where("_p > 0 and _u > 0")
    parts = rows.select(
        "portfolio_id", "sector", (F.coalesce("p_w", F.lit(0.0)) / F.col("_p")).alias("portfolio_weight"),
        (F.coalesce("u_w", F.lit(0.0)) / F.col("_u")).alias("universe_weight"),
        (F.col("p_wr") / F.col("p_w")).alias("portfolio_return"),
        (F.col("u_wr") / F.col("u_w")).alias("universe_return"), (F.col("_b") / F.col("_u")).alias("_b"))
    there = F.coalesce("universe_return", "_b")
    return parts.withColumns({
        "allocation_effect": (F.col("portfolio_weight") - F.col("universe_weight")) * (there - F.col("_b")),
        "selection_effect": F.coalesce(
            F.col("portfolio_weight") * (F.col("portfolio_return") - there), F.lit(0.0))}).drop("_b")
