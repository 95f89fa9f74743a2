"""Tell rows whose key may be in a set from those whose key is not, without a shuffle.

The set becomes a table of bits of fixed size that every task holds. Only rows that hit a set
bit need to meet the set in a join; the texts of all others stay where they are.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.store import spare_name, stored

#: 64-bit words of the table: 8 MB. A larger set only lets more rows through.
WORDS = 1 << 20


def _word(key: str) -> Column:
    return F.shiftright(F.col(key), 6).bitwiseAND(F.lit(WORDS - 1))


def _bit(key: str) -> Column:
    return F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")


def _bit_rows(keys: DataFrame, word: str = "word", bits: str = "bits") -> DataFrame:
    key = keys.columns[0]
    return keys.select(_word(key).alias(word), _bit(key).alias("bit")).groupBy(word).agg(
        F.bit_or("bit").alias(bits))


def key_bits(keys: DataFrame) -> Broadcast:
    """Bit table of the 64-bit hashes in the only column of ``keys``."""
    rows = _bit_rows(keys).toArrow()
    table = np.zeros(WORDS, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key hits a set bit; true for all keys of the set."""
    return table[(keys >> 6) & (WORDS - 1)] >> (keys & 63) & 1 == 1


def marked(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that tells whether ``key`` may be in ``keys``, and return its name too."""
    name, word, bits = (spare_name(rows, x) for x in ("marked", "word", "bits"))
    own = [F.col(f"`{c}`") for c in rows.columns]
    # The table has a fixed number of rows at most, so every task can hold it.
    table = F.broadcast(stored(_bit_rows(keys, word, bits), "key-bits"))
    hit = F.coalesce(F.col(bits).bitwiseAND(_bit(key)) != 0, F.lit(False))
    return rows.withColumn(word, _word(key)).join(table, word, "left").select(
        *own, hit.alias(name)), name
