"""Written tables that cut a job's lineage, and keys of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaweave.session import stored

__all__ = ["row_key", "spare_name", "stored"]


def row_key() -> Column:
    """Hash of ``doc_id`` and ``text``: names a row where ids are missing or repeated.

    Rows that share both share their key.
    """
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def spare_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
