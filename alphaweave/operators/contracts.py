"""Data-quality contracts of the curated inputs.

Schema checks look only at column names and cost no job.  Key checks run one
aggregation over the key columns and bring back at most a handful of example
keys for the error message, never the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 20


class InputDefect(ValueError):
    """A curated input breaks its contract (columns, keys or join)."""


class PortfolioDefect(ValueError):
    """A portfolio cannot be constructed from the given inputs."""


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Fail when ``df`` lacks any of the ``required`` columns; looks at names only."""
    absent = sorted(set(required).difference(df.columns))
    if absent:
        raise InputDefect(f"{table}: no column {', '.join(absent)}")


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row; null key parts group together."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def require_unique(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Fail when a key repeats or (for a single-column key) is null; one job."""
    per_key = duplicate_keys_all(df, key)
    stats = per_key.agg(F.max("rows").alias("most"),
                        F.count(F.when(F.col("rows") > 1, 1)).alias("repeated"),
                        F.sum(F.when(F.col(key[0]).isNull(), F.col("rows"))).alias("nulls")
                        ).first()
    if stats["most"] is not None and stats["most"] > 1:
        examples = per_key.where(F.col("rows") > 1).limit(MAX_EXAMPLES).collect()
        shown = [tuple(r[k] for k in key) for r in examples]
        raise InputDefect(f"{table} has {stats['repeated']} repeated keys {list(key)}, "
                          f"such as {shown}")
    if len(key) == 1 and stats["nulls"]:
        raise InputDefect(f"{table} has null {key[0]} values")


def duplicate_keys_all(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))


def require_overlap(left: DataFrame, right: DataFrame, key: str, what: str) -> None:
    """Fail when the two frames share no value of ``key``."""
    if left.select(key).join(right.select(key), key, "left_semi").isEmpty():
        raise InputDefect(f"{what}: inputs share no {key}")


def require_no_shared_columns(left: DataFrame, right: DataFrame, key: str) -> None:
    shared = (set(left.columns) & set(right.columns)) - {key}
    if shared:
        raise InputDefect(f"inputs share non-key columns {sorted(shared)}")


# ------------------------------------------------------------ defect reports

def _key_text(key: Sequence[str]):
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def repeated_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with row and distinct-row counts.

    Rows are first collapsed to distinct full rows with their multiplicity
    (grouping treats NaN as NaN and null as null), then grouped by key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"))
    return (per_key.where(F.col("rows") >= 2)
            .select(F.lit(table).alias("table_name"), _key_text(key).alias("key_text"),
                    "rows", "versions"))


def pair_conflicts(cov: DataFrame) -> DataFrame:
    """Unordered pairs whose rows carry more than one (correlation, covariance) value.

    Values are encoded null-free so min and max of the encoding differ
    exactly when the group holds two different value pairs.
    """
    lo = F.least("ticker_a", "ticker_b")
    hi = F.greatest("ticker_a", "ticker_b")
    corr = F.nanvl(F.col("correlation"), F.lit(None).cast("double"))
    covar = F.nanvl(F.col("covariance_annual"), F.lit(None).cast("double"))
    code = F.struct(corr.isNull(), F.coalesce(corr, F.lit(0.0)),
                    covar.isNull(), F.coalesce(covar, F.lit(0.0)))
    grouped = (cov.select(lo.alias("ticker_lo"), hi.alias("ticker_hi"),
                          (F.col("ticker_a") < F.col("ticker_b")).alias("_fwd"),
                          (F.col("ticker_a") > F.col("ticker_b")).alias("_rev"),
                          corr.alias("_corr"), covar.alias("_cov"), code.alias("_code"))
               .groupBy("ticker_lo", "ticker_hi")
               .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                    (F.max("_fwd") & F.max("_rev")).alias("both_directions"),
                    F.min("_corr").alias("correlation_min"),
                    F.max("_corr").alias("correlation_max"),
                    F.min("_cov").alias("covariance_min"),
                    F.max("_cov").alias("covariance_max"),
                    F.min("_code").alias("_lo"), F.max("_code").alias("_hi")))
    return grouped.where(F.col("_lo") != F.col("_hi")).drop("_lo", "_hi")


def gold_contract_report(dim: DataFrame, snapshot: DataFrame, cov: DataFrame) -> DataFrame:
    """Ten fixed checks over the three curated inputs, one row each.

    Inputs are taken as stored (no column check on read), so a missing
    column shows up as a count instead of an exception.
    """
    from alphaweave.sources.schemas import (
        COVARIANCE_REQUIRED, DIM_SECURITY_REQUIRED, SNAPSHOT_REQUIRED,
    )

    def key_checks(df, name, required):
        missing = len([c for c in required if c not in df.columns])
        if "ticker" in df.columns:
            dup = (df.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.count(F.when(F.col("n") > 1, 1)).alias("duplicate_keys")))
            nulls = df.agg(F.count(F.when(F.col("ticker").isNull(), 1)).alias("null_keys"))
        else:
            dup = df.agg(F.lit(0).alias("duplicate_keys")).limit(1)
            nulls = df.agg(F.lit(0).alias("null_keys")).limit(1)
        parts = (dup.select(F.lit("duplicate_keys").alias("check"),
                            F.col("duplicate_keys").cast("bigint").alias("violations"))
                 .unionByName(nulls.select(F.lit("null_keys").alias("check"),
                                           F.col("null_keys").cast("bigint").alias("violations"))))
        miss = dup.select(F.lit("missing_columns").alias("check"),
                          F.lit(missing).cast("bigint").alias("violations"))
        return miss.unionByName(parts).select(F.lit(name).alias("table_name"), "check",
                                              "violations")

    out = key_checks(dim, "dim_security", DIM_SECURITY_REQUIRED)
    out = out.unionByName(key_checks(snapshot, "fact_security_snapshot", SNAPSHOT_REQUIRED))
    cov_missing = len([c for c in COVARIANCE_REQUIRED if c not in cov.columns])
    cov = cov.withColumns({c: F.lit(None).cast(
        "string" if c.startswith("ticker") else "double")
        for c in ("ticker_a", "ticker_b", "correlation", "covariance_annual")
        if c not in cov.columns})
    conflicts = pair_conflicts(cov).agg(F.count(F.lit(1)).alias("v"))
    corr = F.col("correlation")
    nan_corr = cov.agg(F.count(F.when(corr.isNull() | F.isnan(corr), 1)).alias("v"))
    cov_rows = (conflicts.select(F.lit("missing_columns").alias("check"),
                                 F.lit(cov_missing).cast("bigint").alias("violations"))
                .unionByName(conflicts.select(F.lit("conflicting_pairs").alias("check"),
                                              F.col("v").cast("bigint").alias("violations")))
                .unionByName(nan_corr.select(F.lit("nan_correlation").alias("check"),
                                             F.col("v").cast("bigint").alias("violations")))
                .select(F.lit("fact_return_covariance").alias("table_name"), "check",
                        "violations"))
    dim, snapshot = (x if "ticker" in x.columns else x.select(
        F.lit(None).cast("string").alias("ticker")) for x in (dim, snapshot))
    shared = (dim.select("ticker").distinct()
              .join(snapshot.select("ticker").distinct(), "ticker", "inner")
              .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
              .select(F.lit("join").alias("table_name"),
                      F.lit("shared_tickers").alias("check"), "violations"))
    return out.unionByName(cov_rows).unionByName(shared)


def require_clean_report(report: DataFrame) -> None:
    """Stop downstream work when a blocking check of the report fails."""
    rows = report.collect()  # ten rows by construction
    bad = [(r["table_name"], r["check"], r["violations"]) for r in rows
           if (r["check"] in ("missing_columns", "duplicate_keys", "null_keys")
               and r["violations"] > 0)
           or (r["check"] == "shared_tickers" and r["violations"] == 0)]
    if bad:
        raise InputDefect(f"curated inputs break their contract: {bad}")
