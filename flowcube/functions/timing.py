"""Calendar years of timestamps and text years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_year(ts: Column | str) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(F.to_utc_timestamp(c, F.current_timezone()))


def cast_year(value: Column | str) -> Column:
    """A year as an integer: fractional text is truncated and unreadable text becomes NULL."""
    c = F.col(value) if isinstance(value, str) else value
    return c.try_cast("double").try_cast("int")
