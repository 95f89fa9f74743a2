"""Value screen: the security master, sector-relative value scores, shortlists.

Ranking is within sector: a factor's percentile is the average 1-based
position of its value among the sector's non-null values (ties share the
mean position) divided by that non-null count.  P/E and price-to-book are
lower-is-better and flipped to ``1 - pct``; return on equity is kept as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaweave.operators.contracts import (
    require_columns, require_no_shared_columns, require_overlap, require_unique,
)
from alphaweave.operators.ranking import top_k_per_group, value_positions
from alphaweave.sources.schemas import (
    DEFAULT_MIN_PEERS, DEFAULT_MIN_SCORE, DEFAULT_TOP_N, DIM_SECURITY_REQUIRED,
    SNAPSHOT_EXTRA, SNAPSHOT_REQUIRED,
)

# (column, short name, higher is better)
RANKED_RATIOS = (
    ("pe_ratio_ttm", "pe", False),
    ("price_to_book", "pb", False),
    ("return_on_equity", "roe", True),
)

MASTER_ORDER = DIM_SECURITY_REQUIRED + SNAPSHOT_REQUIRED[1:] + SNAPSHOT_EXTRA


def security_master(dim: DataFrame, snapshot: DataFrame, validate: bool = True) -> DataFrame:
    """One-to-one join of the security dimension with its latest statistics."""
    if validate:
        require_columns(dim, DIM_SECURITY_REQUIRED, "dim_security")
        require_columns(snapshot, SNAPSHOT_REQUIRED, "fact_security_snapshot")
        require_unique(dim, ["ticker"], "dim_security")
        require_unique(snapshot, ["ticker"], "fact_security_snapshot")
        require_no_shared_columns(dim, snapshot, "ticker")
        require_overlap(dim, snapshot, "ticker", "security master")
    joined = dim.join(snapshot, "ticker", "inner")
    first = [c for c in MASTER_ORDER if c in joined.columns]
    return joined.select(*first, *[c for c in joined.columns if c not in first])


def implied_price(pe: str = "pe_ratio_ttm", eps: str = "eps_ttm"):
    """P/E times EPS, only for strictly positive EPS; null otherwise."""
    return F.when(F.col(eps) > 0, F.col(pe) * F.col(eps)).cast("double")


def sector_percentile_ranks(master: DataFrame, group: str = "sector",
                            factors=RANKED_RATIOS) -> DataFrame:
    """Adds ``<short>_pct`` for each factor, ranked within ``group``.

    All factors are ranked in one pass over their distinct values, and each row looks its own
    values up, so a group of any size is spread over many tasks.
    """
    values = F.array(*[F.struct(F.lit(short).alias("_factor"), F.col(col).alias("_value"))
                       for col, short, _ in factors])
    positions = value_positions(
        master.where(F.col(group).isNotNull()).select(group, F.inline(values)), [group, "_factor"], "_value")
    pct = positions.select(group, "_factor", "_value", (
        (F.col("before") + (F.col("n") + 1) / 2.0) / F.col("total")).alias("_pct"))
    out = master
    for col, short, _ in factors:
        own = pct.where(F.col("_factor") == short).select(
            F.col(group).alias("_group"), "_value", F.col("_pct").alias(f"{short}_pct"))
        out = out.join(own, (F.col(group) == F.col("_group")) & (F.col(col) == F.col("_value")),
                       "left").drop("_group", "_value")
    return out


def value_scores(master: DataFrame, min_peers: int = DEFAULT_MIN_PEERS,
                 group: str = "sector", factors=RANKED_RATIOS) -> DataFrame:
    """Scored universe: master columns plus sector_size, factor scores, value_score."""
    ranked = sector_percentile_ranks(master, group, factors)
    sizes = master.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("sector_size"))
    ranked = ranked.join(sizes, group, "left").select(*ranked.columns, "sector_size")
    scores = []
    for _, short, higher in factors:
        pct = F.col(f"{short}_pct")
        ranked = ranked.withColumn(f"{short}_score", pct if higher else 1 - pct)
        scores.append(F.col(f"{short}_score"))
    total = None
    present = None
    for s in scores:
        term = F.coalesce(s, F.lit(0.0))
        total = term if total is None else total + term
        flag = s.isNotNull().cast("int")
        present = flag if present is None else present + flag
    eligible = F.col(group).isNotNull() & (F.col("sector_size") >= min_peers) & (present > 0)
    ranked = ranked.withColumn("value_score", F.when(eligible, total / present))
    return ranked.drop(*[f"{short}_pct" for _, short, _ in factors])


def _score_order():
    return [F.col("value_score").desc(), F.col("ticker").asc()]


def value_shortlist(scored: DataFrame, min_score: float = DEFAULT_MIN_SCORE,
                    top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` best scores at or above ``min_score``, with rank 1..n.

    ``orderBy().limit()`` plans as a distributed top-k; the rank window then
    runs over at most ``top_n`` rows.
    """
    kept = (scored.where(F.col("value_score").isNotNull()
                         & (F.col("value_score") >= min_score))
            .orderBy(*_score_order()).limit(top_n))
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*_score_order())))


def shortlist_per_group(scored: DataFrame, group: str, min_score: float = DEFAULT_MIN_SCORE,
                        top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Shortlist within each non-null value of ``group`` (salted top-k)."""
    kept = scored.where(F.col(group).isNotNull() & F.col("value_score").isNotNull()
                        & (F.col("value_score") >= min_score))
    return top_k_per_group(kept, [group], _score_order(), top_n, salt_cols=["ticker"])


def with_mandate_defaults(mandates: DataFrame) -> DataFrame:
    """Fill null mandate parameters with the job defaults."""
    from alphaweave.sources.schemas import (
        DEFAULT_BUDGET, DEFAULT_CORRELATION_THRESHOLD, DEFAULT_POSITION_CAP,
        DEFAULT_RISK_FREE, DEFAULT_SECTOR_CAP,
    )
    defaults = {
        "budget": DEFAULT_BUDGET, "top_n": DEFAULT_TOP_N, "min_score": DEFAULT_MIN_SCORE,
        "correlation_threshold": DEFAULT_CORRELATION_THRESHOLD,
        "max_position_weight": DEFAULT_POSITION_CAP,
        "max_sector_weight": DEFAULT_SECTOR_CAP, "risk_free_rate": DEFAULT_RISK_FREE,
    }
    out = mandates
    for col, value in defaults.items():
        if col in out.columns:
            out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(
                "bigint" if col == "top_n" else "double")))
    return out


def mandate_shortlists(scored: DataFrame, mandates: DataFrame) -> DataFrame:
    """Per mandate, the shortlist of its index universe under its own floor and size.

    Because keeping ``value_score >= floor`` keeps a prefix of the score
    order, a mandate's rank equals the rank within its whole universe.  So
    each universe is ranked once (best ``max(top_n)`` rows, salted), the
    whole-universe list once (distributed top-k) for mandates without an
    index, and mandates join that ranked list by index.
    """
    m = (with_mandate_defaults(mandates)
         .select("portfolio_id", "market_index", "top_n", "min_score")
         .where(F.col("top_n") > 0))
    max_top = m.agg(F.max("top_n")).first()[0]
    base = scored.where(F.col("value_score").isNotNull()).select(
        "ticker", "sector", "market_index", "value_score")
    if max_top is None or max_top <= 0:
        return base.select(F.lit(None).cast("bigint").alias("portfolio_id"), "ticker",
                           "sector", "value_score", F.lit(1).alias("rank")).limit(0)
    max_top = int(max_top)
    by_index = top_k_per_group(base.where(F.col("market_index").isNotNull()),
                               ["market_index"], _score_order(), max_top,
                               salt_cols=["ticker"])
    whole = (base.orderBy(*_score_order()).limit(max_top)
             .withColumn("rank", F.row_number().over(Window.orderBy(*_score_order()))))
    # Each mandate asks for ranks 1..top_n: an equi-join on (index, rank)
    # touches exactly the rows it returns.
    wanted = m.withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("top_n").cast("int"))))
    cols = [F.col("m.portfolio_id").alias("portfolio_id"), F.col("s.ticker").alias("ticker"),
            F.col("s.sector").alias("sector"), F.col("s.value_score").alias("value_score"),
            F.col("s.rank").cast("int").alias("rank")]
    floor = F.col("s.value_score") >= F.col("m.min_score")
    indexed = (wanted.where(F.col("market_index").isNotNull()).alias("m")
               .join(by_index.alias("s"),
                     (F.col("m.market_index") == F.col("s.market_index"))
                     & (F.col("m.rank") == F.col("s.rank")) & floor)
               .select(*cols))
    universal = (wanted.where(F.col("market_index").isNull()).alias("m")
                 .join(whole.alias("s"), (F.col("m.rank") == F.col("s.rank")) & floor)
                 .select(*cols))
    return indexed.unionByName(universal)
