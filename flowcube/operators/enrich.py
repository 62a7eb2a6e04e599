"""Year-dependent donor and recipient attributes of each flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcube.functions import bilateral_flag, eu_flag, override_region
from flowcube.operators.joins import lookup

ENRICHED_COLUMNS = (
    "recipient_display_short",
    "donor_display_short",
    "year",
    "donor_multilat",
    "donor_private",
    "donor_eu",
    "donor_bilat",
    "recipient_iso",
    "recipient_region_display_complete_abb",
    "flow",
    "sectorcode",
    "sectorname",
    "commit",
    "disb",
)


def enrich_flows(flows: DataFrame, country_years: DataFrame, *also: str) -> DataFrame:
    """Attach the donor's EU membership and classes and the recipient's code and region.

    Both lookups match the exact standard name and the exact year, with no carrying of
    other years; a repeated country-year key repeats the flow once per matching row.
    EU Institutions always counts as an EU member, and the regional recipients take
    their fixed region whatever the lookup says. `also` names further columns to keep.
    """
    cy = country_years
    f = lookup(flows, cy, [("donor_display_short", "country_display_short"), ("year", "year")], [("eu", "__eu")])
    f = f.select(
        "recipient_display_short",
        "donor_display_short",
        "year",
        F.col("multilat").alias("donor_multilat"),
        F.col("private").alias("donor_private"),
        eu_flag("donor_display_short", "__eu").alias("donor_eu"),
        bilateral_flag("multilat", "private").alias("donor_bilat"),
        "flow",
        "sectorcode",
        "sectorname",
        "commit",
        "disb",
        *also,
    )
    f = lookup(
        f,
        cy,
        [("recipient_display_short", "country_display_short"), ("year", "year")],
        [("iso_code", "recipient_iso"), ("region_display_complete_abb", "__region")],
    )
    f = f.withColumn(
        "recipient_region_display_complete_abb",
        override_region("recipient_display_short", "__region"),
    )
    return f.select(*ENRICHED_COLUMNS, *also)
