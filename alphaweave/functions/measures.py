"""The fifteen named universe measures, as aggregate columns.

Any grouping of the security master works: by sector, index universe, both, or none.
Medians are exact and picked from the positions of the distinct values, so that no task has
to hold a group; the other measures are plain Spark aggregates with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaweave.operators.ranking import value_positions

# Measure name -> (aggregate, input column), over security-master rows, nulls skipped.
MEASURES: dict[str, tuple[str, str]] = {
    "securities": ("count", "ticker"),
    "total_market_cap": ("sum_long", "market_cap"),
    "avg_annualised_return": ("avg", "annualised_return"),
    "avg_volatility": ("avg", "annualised_volatility"),
    "avg_sharpe_ratio": ("avg", "sharpe_ratio"),
    "avg_max_drawdown": ("avg", "max_drawdown"),
    "best_sharpe_ratio": ("max", "sharpe_ratio"),
    "worst_max_drawdown": ("min", "max_drawdown"),
    "avg_beta": ("avg", "beta"),
    "median_pe_ttm": ("median", "pe_ratio_ttm"),
    "median_ev_ebitda": ("median", "ev_ebitda"),
    "avg_dividend_yield": ("avg", "dividend_yield"),
    "avg_price_to_book": ("avg", "price_to_book"),
    "avg_return_on_equity": ("avg", "return_on_equity"),
    "avg_operating_margin": ("avg", "operating_margin"),
}

_AGGREGATES = {
    "count": F.count,
    "sum_long": lambda c: F.sum(c).cast("bigint"),
    "avg": F.avg,
    "max": F.max,
    "min": F.min,
}


def medians_by(master: DataFrame, columns: dict[str, str], *dims: str) -> DataFrame:
    """Exact medians per combination of ``dims``; ``columns`` maps result names to columns."""
    values = F.array(*[F.struct(F.lit(name).alias("_measure"), F.col(col).cast("double").alias("_value"))
                       for name, col in columns.items()])
    at = value_positions(master.select(*dims, F.inline(values)), [*dims, "_measure"], "_value")

    def value_at(position):
        here = (F.col("before") < position) & (position <= F.col("before") + F.col("n"))
        return F.when(here, F.col("_value"))

    total = F.col("total")
    lower, upper = F.floor((total + 1) / 2), F.floor(total / 2) + 1
    return at.groupBy(*dims).agg(*[
        ((F.max(F.when(F.col("_measure") == name, value_at(lower)))
          + F.max(F.when(F.col("_measure") == name, value_at(upper)))) / 2).alias(name)
        for name in columns])


def measures_by(master: DataFrame, *dims: str) -> DataFrame:
    """All measures per combination of ``dims`` (none: one row overall)."""
    plain = [_AGGREGATES[how](col).alias(name) for name, (how, col) in MEASURES.items()
             if how != "median"]
    medians = {name: col for name, (how, col) in MEASURES.items() if how == "median"}
    # Each group has one row of either kind, so the largest value of a column is its only one.
    parts = master.groupBy(*dims).agg(*plain).unionByName(
        medians_by(master, medians, *dims), allowMissingColumns=True)
    return parts.groupBy(*dims).agg(*[F.max(name).alias(name) for name in MEASURES])


def approx_median(col: str, relative_rank_error: float = 0.01) -> Column:
    """Median within ``relative_rank_error`` of n in rank, from a bounded sketch."""
    accuracy = max(1, int(round(1.0 / relative_rank_error)))
    return F.percentile_approx(col, 0.5, accuracy * 10)
