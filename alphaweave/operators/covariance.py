"""Pairwise covariance: direction resolution, restriction to ticker sets, matrices.

The input states each unordered pair once, but some pairs are stated as
(b, a), some in both directions with different values, and some repeated.
Everything here starts from one aggregation of the rows by unordered pair
(:func:`pair_table`) that keeps, per direction, the winning row: smallest
covariance_annual, then smallest correlation, nulls last.  A looked-up
direction (x, y) uses the rows stated as (x, y) if any, otherwise the rows
stated as (y, x).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_COLS = ("correlation", "covariance_daily", "covariance_annual", "common_trading_days")


def _order_key():
    """Row preference inside one direction, as a null-free ascending struct."""
    parts = []
    for c in ("covariance_annual", "correlation", "covariance_daily", "common_trading_days"):
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def restrict_to(cov: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose two ends are both in ``tickers`` (a one-column frame).

    Two semi joins; the ticker set is small next to the pair table, and AQE
    turns the joins into broadcasts when its measured size allows.
    """
    t = tickers.select(F.col(tickers.columns[0]).alias("_t")).distinct()
    return (cov.join(t, cov["ticker_a"] == t["_t"], "left_semi")
            .join(t, cov["ticker_b"] == t["_t"], "left_semi"))


def pair_table(cov: DataFrame) -> DataFrame:
    """One row per unordered pair: ticker_lo <= ticker_hi, fwd and rev winners.

    ``fwd`` is the winning row stated as (lo, hi), ``rev`` the winning row
    stated as (hi, lo); either may be null.  The diagonal only has ``fwd``.
    """
    lo = F.least("ticker_a", "ticker_b")
    hi = F.greatest("ticker_a", "ticker_b")
    row = F.struct(_order_key().alias("k"), *[F.col(c) for c in VALUE_COLS])
    forward = F.col("ticker_a") == lo
    grouped = (cov.select(lo.alias("ticker_lo"), hi.alias("ticker_hi"),
                          forward.alias("_fwd"), row.alias("_row"))
               .groupBy("ticker_lo", "ticker_hi")
               .agg(F.min(F.when(F.col("_fwd"), F.col("_row"))).alias("fwd"),
                    F.min(F.when(~F.col("_fwd"), F.col("_row"))).alias("rev")))
    def strip(side):
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in VALUE_COLS])

    return grouped.select(
        "ticker_lo", "ticker_hi",
        F.when(F.col("fwd").isNotNull(), strip("fwd")).alias("fwd"),
        F.when(F.col("rev").isNotNull(), strip("rev")).alias("rev"))


def cov_symmetric(cov: DataFrame) -> DataFrame:
    """Every stated pair in both directions; the diagonal once."""
    pairs = pair_table(cov)
    there = F.struct(F.col("ticker_lo").alias("ticker_a"), F.col("ticker_hi").alias("ticker_b"),
                     F.coalesce(F.col("fwd"), F.col("rev")).alias("v"))
    back = F.struct(F.col("ticker_hi").alias("ticker_a"), F.col("ticker_lo").alias("ticker_b"),
                    F.coalesce(F.col("rev"), F.col("fwd")).alias("v"))
    both = F.when(F.col("ticker_lo") == F.col("ticker_hi"), F.array(there)) \
        .otherwise(F.array(there, back))
    return (pairs.select(F.explode(both).alias("p"))
            .select("p.ticker_a", "p.ticker_b", *[F.col(f"p.v.{c}").alias(c) for c in VALUE_COLS]))


def pair_values(cov: DataFrame) -> DataFrame:
    """Unordered pairs (ticker_lo <= ticker_hi) with the (lo, hi) lookup values,
    the mean covariance of the two directions, and whether a covariance is supplied."""
    pairs = pair_table(cov)
    there = F.coalesce(F.col("fwd"), F.col("rev"))
    back = F.coalesce(F.col("rev"), F.col("fwd"))
    a, b = there["covariance_annual"], back["covariance_annual"]
    mean = (F.when(a.isNotNull() & b.isNotNull(), (a + b) / 2)
            .otherwise(F.coalesce(a, b)))
    return pairs.select(
        "ticker_lo", "ticker_hi",
        there["correlation"].alias("correlation"),
        there["covariance_annual"].alias("covariance_annual"),
        mean.alias("covariance_mean"),
        (a.isNotNull() | b.isNotNull()).alias("supplied"))


def pair_correlations(cov: DataFrame) -> DataFrame:
    """Off-diagonal unordered pairs with the (lo, hi) correlation."""
    return (pair_values(cov).where(F.col("ticker_lo") != F.col("ticker_hi"))
            .select(F.col("ticker_lo").alias("ticker_a"), F.col("ticker_hi").alias("ticker_b"),
                    "correlation"))


def group_pairs(members: DataFrame, group: str, ticker: str = "ticker",
                ordered: bool = True, diagonal: bool = True) -> DataFrame:
    """All (x, y) ticker pairs within each group of ``members``.

    Groups are bounded candidate lists (a mandate's shortlist), so the
    output is the |K|^2 (or |K|(|K|+1)/2 unordered) pairs the caller needs.
    """
    left = members.select(F.col(group), F.col(ticker).alias("x"))
    right = members.select(F.col(group), F.col(ticker).alias("y"))
    cond = [group]
    pairs = left.join(right, cond)
    if not ordered:
        pairs = pairs.where(F.col("x") <= F.col("y"))
    if not diagonal:
        pairs = pairs.where(F.col("x") != F.col("y"))
    return pairs


def pair_restriction(cov: DataFrame, shortlists: DataFrame) -> DataFrame:
    """Per group, the covariance rows (as given) with both ends in the group's list."""
    kept = restrict_to(cov, shortlists.select("ticker"))
    pairs = group_pairs(shortlists, "portfolio_id")
    return (kept.join(pairs, (kept["ticker_a"] == pairs["x"]) & (kept["ticker_b"] == pairs["y"]))
            .select("portfolio_id", "ticker_a", "ticker_b", "correlation", "covariance_annual"))


def cov_matrix_complete(cov: DataFrame, shortlists: DataFrame) -> DataFrame:
    """Per group, the |K| x |K| matrix in long form with null gaps."""
    sym = cov_symmetric(restrict_to(cov, shortlists.select("ticker")))
    pairs = group_pairs(shortlists, "portfolio_id")
    joined = pairs.join(sym, (pairs["x"] == sym["ticker_a"]) & (pairs["y"] == sym["ticker_b"]),
                        "left")
    return joined.select("portfolio_id", F.col("x").alias("ticker_a"), F.col("y").alias("ticker_b"),
                         "covariance_annual",
                         F.col("covariance_annual").isNotNull().alias("present"))


def missing_pairs(cov: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per group, needed unordered candidate pairs without a supplied covariance."""
    supplied = (pair_values(restrict_to(cov, candidates.select("ticker")))
                .where("supplied").select("ticker_lo", "ticker_hi"))
    needed = group_pairs(candidates, "portfolio_id", ordered=False)
    counts = candidates.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"))
    gaps = needed.join(supplied, (needed["x"] == supplied["ticker_lo"])
                       & (needed["y"] == supplied["ticker_hi"]), "left_anti")
    return (gaps.join(counts, "portfolio_id")
            .select("portfolio_id", F.col("x").alias("ticker_lo"), F.col("y").alias("ticker_hi"),
                    "candidates"))


def sector_pair_correlation(cov: DataFrame, dim: DataFrame) -> DataFrame:
    pairs = pair_correlations(cov).where(F.col("correlation").isNotNull())
    sa = dim.select(F.col("ticker").alias("ticker_a"), F.col("sector").alias("sa"))
    sb = dim.select(F.col("ticker").alias("ticker_b"), F.col("sector").alias("sb"))
    joined = (pairs.join(sa, "ticker_a").join(sb, "ticker_b")
              .where(F.col("sa").isNotNull() & F.col("sb").isNotNull()))
    return (joined.groupBy(F.least("sa", "sb").alias("sector_1"),
                           F.greatest("sa", "sb").alias("sector_2"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg("correlation").alias("avg_correlation"),
                 F.avg(F.abs("correlation")).alias("avg_abs_correlation")))


def covariance_coverage(cov: DataFrame, dim: DataFrame) -> DataFrame:
    members = (dim.where(F.col("market_index").isNotNull())
               .select("ticker", "market_index").distinct())
    sizes = members.groupBy("market_index").agg(F.count(F.lit(1)).alias("members"))
    keys = cov.select(F.least("ticker_a", "ticker_b").alias("lo"),
                      F.greatest("ticker_a", "ticker_b").alias("hi")).distinct()
    ml = members.select(F.col("ticker").alias("lo"), F.col("market_index").alias("ia"))
    mh = members.select(F.col("ticker").alias("hi"), F.col("market_index").alias("ib"))
    inside = (keys.join(ml, "lo").join(mh, "hi").where(F.col("ia") == F.col("ib"))
              .select("lo", "hi", F.col("ia").alias("market_index")))
    present = inside.groupBy("market_index").agg(F.count(F.lit(1)).alias("present_pairs"))
    linked = (inside.where(F.col("lo") != F.col("hi"))
              .select("market_index", F.explode(F.array("lo", "hi")).alias("ticker"))
              .distinct()
              .groupBy("market_index").agg(F.count(F.lit(1)).alias("linked")))
    out = sizes.join(present, "market_index", "left").join(linked, "market_index", "left")
    m = F.col("members").cast("bigint")
    return out.select(
        "market_index", m.alias("members"),
        (m * (m + 1) / 2).cast("bigint").alias("expected_pairs"),
        F.coalesce(F.col("present_pairs"), F.lit(0)).cast("bigint").alias("present_pairs"),
        ((m * (m + 1) / 2).cast("bigint")
         - F.coalesce(F.col("present_pairs"), F.lit(0))).cast("bigint").alias("missing_pairs"),
        (m - F.coalesce(F.col("linked"), F.lit(0))).cast("bigint").alias("members_without_pairs"))


def wide_matrix(cov: DataFrame, tickers: list[str], value: str = "covariance_annual") -> DataFrame:
    """Square wide matrix over ``tickers`` in list order, padded with nulls.

    The ticker list is an explicit, bounded argument: pivoting needs its
    values up front and the output has one column per name.
    """
    spark = cov.sparkSession
    order = spark.createDataFrame([(i, t) for i, t in enumerate(tickers)],
                                  "position int, ticker string")
    sym = cov_symmetric(restrict_to(cov, order.select("ticker")))
    wide = (sym.groupBy("ticker_a").pivot("ticker_b", tickers).agg(F.first(value)))
    out = order.join(wide, order["ticker"] == wide["ticker_a"], "left")
    return out.select("position", "ticker", *[F.col(f"`{t}`") for t in tickers]).orderBy("position")
