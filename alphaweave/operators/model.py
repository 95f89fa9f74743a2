"""Entity model over the curated tables: traversals, statements and defect reports.

Securities link to their sector, their yearly statements and the portfolios
holding them.  Yearly statements are cleaned once: exact repeats collapse
and keys stated by differing rows (restatements) are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaweave.sources.schemas import FINANCIAL_VALUES

FINANCIAL_KEY = ("ticker", "fiscal_year")


def _null_safe_struct(cols: Sequence[str]):
    """A struct that orders and compares rows with nulls as ordinary values."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return F.struct(*parts)


def single_version_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of keys stated by exactly one distinct row (repeats collapse).

    One aggregation: a key is kept when the smallest and largest full row of
    its group are equal, so no row set is collected per key.
    """
    others = [c for c in df.columns if c not in key]
    full = F.struct(*[F.col(c) for c in others])
    probe = _null_safe_struct(others)
    grouped = df.groupBy(*key).agg(
        F.min(probe).alias("_lo"), F.max(probe).alias("_hi"),
        F.min_by(full, probe).alias("_row"))
    return (grouped.where(F.col("_lo") == F.col("_hi"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def clean_financials(financials: DataFrame) -> DataFrame:
    return single_version_rows(financials, FINANCIAL_KEY)


def financial_history(dim: DataFrame, financials: DataFrame) -> DataFrame:
    fin = clean_financials(financials)
    return (fin.join(dim.select("ticker", "sector"), "ticker", "inner")
            .select("ticker", "sector", "fiscal_year", "period_end", "revenue",
                    "operating_income", "net_income", "eps_diluted", "book_equity",
                    "free_cash_flow", "net_debt"))


def _growth(col: str):
    prev = F.col(f"_prev_{col}")
    ok = F.col("_prev_year") == F.col("fiscal_year") - 1
    return F.when(ok & prev.isNotNull() & (prev > 0) & F.col(col).isNotNull(),
                  F.col(col) / prev - 1)


def financial_trend(financials: DataFrame) -> DataFrame:
    """Year-on-year growth; a ticker's years form one small window partition."""
    fin = clean_financials(financials).select(
        "ticker", "fiscal_year", "revenue", "net_income", "eps_diluted")
    w = Window.partitionBy("ticker").orderBy("fiscal_year")
    out = fin.withColumn("_prev_year", F.lag("fiscal_year").over(w))
    for c in ("revenue", "net_income", "eps_diluted"):
        out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
    return out.select(
        "ticker", "fiscal_year", "revenue",
        _growth("revenue").alias("revenue_growth"),
        _growth("net_income").alias("net_income_growth"),
        _growth("eps_diluted").alias("eps_growth"),
        F.row_number().over(w).cast("bigint").alias("years_on_record"))


def financials_by_sector_year(dim: DataFrame, financials: DataFrame) -> DataFrame:
    fin = clean_financials(financials).join(
        dim.where(F.col("sector").isNotNull()).select("ticker", "sector"), "ticker", "inner")
    both = F.col("net_income").isNotNull() & F.col("revenue").isNotNull()
    agg = fin.groupBy("sector", "fiscal_year").agg(
        F.count("ticker").alias("companies"),
        F.sum("revenue").alias("revenue"),
        F.sum("net_income").alias("net_income"),
        F.sum("free_cash_flow").alias("free_cash_flow"),
        F.sum(F.when(both, F.col("net_income"))).alias("_ni"),
        F.sum(F.when(both, F.col("revenue"))).alias("_rev"))
    return agg.select(
        "sector", "fiscal_year", F.col("companies").cast("bigint"), "revenue",
        "net_income", "free_cash_flow",
        F.when(F.col("_rev") != 0, F.col("_ni") / F.col("_rev")).alias("net_margin"))


def distinct_row_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key: rows and distinct full rows (NaN equal to NaN, null to null)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*key).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"))


def restated_financials(raw_financials: DataFrame) -> DataFrame:
    """Keys stated more than once, with the columns whose values differ."""
    key = list(FINANCIAL_KEY)
    others = [c for c in raw_financials.columns if c not in key]
    per_row = raw_financials.groupBy(*raw_financials.columns).agg(
        F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions")]
    for c in others:
        aggs += [F.count(c).alias(f"_c_{c}"),
                 (F.min(c) == F.max(c)).alias(f"_e_{c}")]
    grouped = per_row.groupBy(*key).agg(*aggs).where(F.col("rows") > 1)
    flags = []
    for c in sorted(others):
        differs = ((F.col(f"_c_{c}") > 0) & (F.col(f"_c_{c}") < F.col("versions"))) | \
                  (F.col(f"_e_{c}") == F.lit(False))
        flags.append(F.when(differs, F.lit(c)))
    names = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return grouped.select(*key, "rows", "versions", names.alias("differing_columns"))


def sector_peers(dim: DataFrame) -> DataFrame:
    members = dim.where(F.col("sector").isNotNull()).select("ticker", "sector").distinct()
    sizes = members.groupBy("sector").agg(F.count(F.lit(1)).alias("_n"))
    return (members.join(sizes, "sector")
            .select("ticker", "sector", (F.col("_n") - 1).cast("bigint").alias("peers")))


def sector_entity(dim: DataFrame) -> DataFrame:
    return (dim.where(F.col("sector").isNotNull())
            .groupBy("sector")
            .agg(F.countDistinct("ticker").alias("securities"),
                 F.countDistinct("industry").alias("industries")))


def recommended_holdings(holdings: DataFrame) -> DataFrame:
    """Frozen recommended positions, identical rows once."""
    return holdings.where(F.col("source") == "recommendation").distinct()


def held_positions(dim: DataFrame, holdings: DataFrame) -> DataFrame:
    held = recommended_holdings(holdings)
    return (held.join(dim.select("ticker", "sector"), "ticker", "inner")
            .groupBy("ticker", "sector")
            .agg(F.countDistinct("portfolio_id").alias("portfolios"),
                 F.sum("shares").cast("bigint").alias("shares"),
                 F.sum(F.col("shares") * F.col("price")).alias("cost")))
