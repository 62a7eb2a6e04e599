"""Human-readable money and range labels.

Numbers are rounded half to even on exact decimals and printed without thousands
separators, exponents or trailing zeros.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(value: Column | str) -> Column:
    """A decimal as plain text with trailing fractional zeros and a bare point removed."""
    s = _col(value).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, "0+$", ""), "\\.$", "")
    return F.when(s.contains("."), trimmed).otherwise(s)


def _scaled(total: Column, factor: str) -> Column:
    return F.bround(total * F.lit(Decimal(factor)), 2)


def money_label(total: Column | str) -> Column:
    """Dashboard money label of a dollar total (decimal).

    Above 999,999,999 it reads "$1.21 Billion"; strictly between 999,999 and 999,999,999
    "$7.25 Million"; strictly between 1,000 and 999,999 "$30 Thousand"; anything else,
    including negatives and the three boundary values, the whole-dollar amount "$12".
    NULL gives NULL.
    """
    t = _col(total)
    return (
        F.when(t > 999999999, F.concat(F.lit("$"), plain_number(_scaled(t, "0.000000001")), F.lit(" Billion")))
        .when((t < 999999999) & (t > 999999), F.concat(F.lit("$"), plain_number(_scaled(t, "0.000001")), F.lit(" Million")))
        .when((t < 999999) & (t > 1000), F.concat(F.lit("$"), plain_number(_scaled(t, "0.001")), F.lit(" Thousand")))
        .when(t.isNotNull(), F.concat(F.lit("$"), plain_number(F.bround(t, 0))))
    )


def interval_label(lo: Column | str, hi: Column | str) -> Column:
    """"lo - hi" with both bounds rounded half to even to two decimals."""

    def two_places(c: Column) -> Column:
        return plain_number(F.bround(c.cast("decimal(27,3)"), 2))

    return F.concat(two_places(_col(lo)), F.lit(" - "), two_places(_col(hi)))
