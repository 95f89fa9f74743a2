"""Calendar days of instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(instant: Column | str) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    column = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / DAY_MICROS).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at which a date begins in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * DAY_MICROS)
