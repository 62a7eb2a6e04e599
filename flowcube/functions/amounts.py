"""Money: scaling reported millions to exact dollar cents and summing them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.schemas import MONEY


def scale_amount(amount: Column | str, scale: int = rules.AMOUNT_SCALE) -> Column:
    """Millions to dollars, rounded to cents half away from zero, as decimal(24,2).

    NaN is treated as missing, so it becomes NULL like a missing amount.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    known = F.when(~F.isnan(c), c)
    return F.round(known * F.lit(float(scale)), 2).cast(MONEY)


def from_cents(cents: Column | str) -> Column:
    """A whole number of cents as decimal(24,2) money (exact)."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(22,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def scaled_cents(amount: Column | str, scale: int = rules.AMOUNT_SCALE) -> Column:
    """The whole cents of `scale_amount(amount)` as a 64-bit integer, computed without decimals.

    The amount rounded to cents as a double is the double nearest to k/100, so
    multiplying by 100 and rounding gives exactly k, the same cents as the decimal form.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    known = F.when(~F.isnan(c), c)
    return F.round(F.round(known * F.lit(float(scale)), 2) * F.lit(100.0)).cast("long")


def parts_sum(high: Column, low: Column) -> Column:
    """Money from the sums of 10**9 cents and of the cents beyond (see `money_parts`); 0 when all are NULL."""
    whole = F.sum(high).cast("decimal(22,0)") * F.lit(Decimal(10**7))
    return F.coalesce((whole + from_cents(F.sum(low))).cast(MONEY), F.lit(0).cast(MONEY))


def cents_sum(cents: Column | str) -> Column:
    """Sum of whole cents as decimal(24,2) money, 0 when all are NULL. See `money_sum`."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return parts_sum(F.call_function("div", c, F.lit(10**9)), c % F.lit(10**9))


def money_parts(amount: Column | str) -> tuple[Column, Column]:
    """A money column as two 64-bit integers: units of 10**9 cents, and the cents beyond."""
    c = (F.col(amount) if isinstance(amount, str) else amount).cast(MONEY)
    unit = F.lit(Decimal(10**7))
    return F.call_function("div", c, unit), ((c % unit) * F.lit(100)).cast("long")


def money_sum(amount: Column | str) -> Column:
    """Sum of a money column that skips NULLs, is 0 when all are NULL, and stays decimal(24,2).

    The sum runs over two 64-bit integers, units of 10**9 cents and the cents beyond, which
    keeps the aggregation in generated code (a decimal(24,2) buffer needs arbitrary-precision
    objects). It is exact for all that the result type holds.
    """
    return parts_sum(*money_parts(amount))
