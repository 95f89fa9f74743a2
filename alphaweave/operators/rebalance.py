"""Turning what a portfolio holds into a new plan made at its present value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaweave.operators.model import recommended_holdings
from alphaweave.operators.screen import implied_price
from alphaweave.operators.track import portfolio_cash


def held_shares(holdings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Recommended shares per portfolio and ticker at today's price.

    Names without a price can be neither valued nor traded, so they have no row.
    """
    prices = snapshot.groupBy("ticker").agg(F.min(implied_price()).alias("price")).where("price is not null")
    return (recommended_holdings(holdings).groupBy("portfolio_id", "ticker")
            .agg(F.sum("shares").alias("held_shares")).join(prices, "ticker"))


def present_value(holdings: DataFrame, held: DataFrame) -> DataFrame:
    """Per portfolio its cash, 0 if unknown, and what cash and priced names are worth together."""
    amounts = held.groupBy("portfolio_id").agg(F.sum(F.col("held_shares") * F.col("price")).alias("_names"))
    cash = F.coalesce(F.col("cash"), F.lit(0.0))
    return (portfolio_cash(recommended_holdings(holdings)).join(amounts, "portfolio_id", "left")
            .select("portfolio_id", cash.alias("cash_before"),
                    (cash + F.coalesce(F.col("_names"), F.lit(0.0))).alias("value")))


def share_orders(held: DataFrame, values: DataFrame, plan: DataFrame) -> DataFrame:
    """Shares to buy (above 0), sell (below 0) or keep, for every portfolio that ``plan`` covers."""
    after = plan.groupBy("portfolio_id").agg(F.max("leftover_cash").alias("cash_after"))
    new = plan.select("portfolio_id", "ticker", F.col("price").alias("_price"), F.col("shares").alias("_new"))
    old, wanted = F.coalesce(F.col("held_shares"), F.lit(0)), F.coalesce(F.col("_new"), F.lit(0))
    return (held.join(new, ["portfolio_id", "ticker"], "full").join(after, "portfolio_id")
            .join(values, "portfolio_id").select(
        "portfolio_id", "ticker", F.coalesce("price", "_price").alias("price"),
        old.cast("bigint").alias("held_shares"), wanted.cast("bigint").alias("new_shares"),
        (wanted - old).cast("bigint").alias("order_shares"), "cash_before", "cash_after"))
