"""Donor class flags and their group labels.

Flags are nullable integers: 1, 0, or NULL when the class is unknown. A NULL
condition gives a NULL flag, never the "else" value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcube import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_flag(bi_multi: Column | str, code: int) -> Column:
    """1 when the donor class code equals `code`, 0 otherwise, NULL when it is unknown."""
    return (_col(bi_multi) == F.lit(code)).cast("int")


def private_flag(
    bi_multi: Column | str,
    donor_name: Column | str,
    exempt: Iterable[str] = rules.PRIVATE_FLAG_EXEMPT_DONORS,
    code: int = rules.PRIVATE_CODE,
) -> Column:
    """Private-donor flag with the fix for donors that misreport rows as private.

    The exempt donors get 0 even when the class is unknown; a NULL donor name gives NULL.
    """
    donor = _col(donor_name)
    return (
        F.when(donor.isNull(), F.lit(None).cast("int"))
        .when(donor.isin(list(exempt)), F.lit(0))
        .otherwise(class_flag(bi_multi, code))
    )


def eu_flag(
    donor: Column | str, looked_up: Column | str, members: Iterable[str] = (rules.EU_INSTITUTIONS,)
) -> Column:
    """EU membership of a donor in a year: forced to 1 for EU bodies, NULL for a NULL donor."""
    d = _col(donor)
    hit = d.isin(list(members))
    return F.when(hit, F.lit(1)).when(~hit, _col(looked_up).cast("int"))


def bilateral_flag(multilat: Column | str, private: Column | str) -> Column:
    """1 when neither multilateral nor private, 0 when either is 1 (even if the other is NULL)."""
    return ((_col(multilat) == 0) & (_col(private) == 0)).cast("int")
