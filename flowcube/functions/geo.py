"""Regions and sector bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcube import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Value of `key` in a literal map, NULL when absent or NULL."""
    if not mapping:
        return F.lit(None).cast("string")
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.when(key.isNotNull(), F.try_element_at(literal, key))


def override_region(
    recipient: Column | str,
    region: Column | str,
    overrides: Mapping[str, str] = rules.REGIONAL_RECIPIENT_REGIONS,
) -> Column:
    """The region code of a regional recipient, else the looked-up region (NULL stays NULL)."""
    return F.coalesce(_lookup(overrides, _col(recipient)), _col(region))


def recode_region(
    value: Column | str, names: Mapping[str, str] = rules.REGION_DISPLAY_NAMES
) -> Column:
    """Region codes to display names; any other value (E&E, country names) passes through."""
    v = _col(value)
    return F.coalesce(_lookup(names, v), v)


def sector_band(
    sector_code: Column | str,
    bands: Sequence[tuple[int, int, str]] = rules.SECTOR_BANDS,
    other: str = rules.OTHER_SECTOR_BAND,
) -> Column:
    """Top-sector band of a sector code; other non-NULL codes are `other`, NULL stays NULL."""
    code = _col(sector_code)
    expr = None
    for lo, hi, band in bands:
        cond = code.between(lo, hi)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.when(code.isNotNull(), F.lit(other))
