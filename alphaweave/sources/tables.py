"""Scans of the curated tables.

Each scan checks the required columns by name, casts the known columns to
their declared types and turns NaN into null in every double column, once,
so later predicates never see NaN (Spark orders NaN above every number and
treats NaN = NaN as true).  Column pruning and filter pushdown still reach
the Parquet reader because the cleaning is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaweave.operators.contracts import require_columns
from alphaweave.sources.schemas import REQUIRED, TABLE_TYPES


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def conform(df: DataFrame, name: str, check: bool = True) -> DataFrame:
    """Check, cast and NaN-clean a frame that holds table ``name``."""
    if check:
        require_columns(df, REQUIRED.get(name, ()), name)
    types = TABLE_TYPES.get(name, {})
    cols = []
    for field in df.schema.fields:
        wanted = types.get(field.name)
        if wanted is not None and field.dataType != wanted:
            cols.append(F.col(field.name).cast(wanted).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return nan_to_null(df.select(*cols))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               check: bool = True) -> DataFrame:
    """Scan table ``name`` stored below ``root``; NaN becomes null."""
    return conform(spark.read.format(fmt).load(table_path(root, name)), name, check)


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table as stored, NaN kept (for defect reports that count NaN)."""
    return spark.read.format(fmt).load(table_path(root, name))
