"""Column expressions: amounts, donor classes, regions, sector bands and labels.

Each function returns a native Spark `Column`, so it runs inside whole-stage code
generation on any table it is applied to.
"""

from flowcube.functions.amounts import cents_sum, money_parts, money_sum, parts_sum, scale_amount, scaled_cents
from flowcube.functions.classes import (
    bilateral_flag,
    class_flag,
    eu_flag,
    private_flag,
)
from flowcube.functions.geo import override_region, recode_region, sector_band
from flowcube.functions.labels import interval_label, money_label, plain_number
from flowcube.functions.timing import cast_year, utc_year

__all__ = [
    "bilateral_flag",
    "cents_sum",
    "scaled_cents",
    "cast_year",
    "class_flag",
    "eu_flag",
    "interval_label",
    "money_label",
    "money_parts",
    "money_sum",
    "override_region",
    "parts_sum",
    "plain_number",
    "private_flag",
    "recode_region",
    "scale_amount",
    "sector_band",
    "utc_year",
]
