"""The long cube: country rows plus overlapping recipient and donor subtotals.

The cube has four quadrants, told apart by `recipientagg` and `donoragg`:

* (0, 0) one row per enriched flow to a country (never merged),
* (1, 0) regions and World per single donor (and donor class flags),
* (0, 1) countries per donor group,
* (1, 1) regions and World per donor group.

Groups overlap (an EU member is counted in Bilateral Donors, EU Members and
Institutions and World), so the same dollar appears in several rows: never sum the
whole cube. Quadrant (0, 0) passes on the enriched flows. For the others every flow is fanned
out to each recipient level it belongs to and each donor level, then summed in a single
aggregation with partial sums per task, which also absorbs the hot World keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.functions import money_parts, parts_sum, recode_region, sector_band
from flowcube.operators.clean import distinct_aliases
from flowcube.operators.joins import lookup
from flowcube.schemas import CUBE_COLUMNS, MONEY

_FLAG_COLUMNS = ("donor_multilat", "donor_private", "donor_eu", "donor_bilat")
_DETAIL_KEYS = ("year", "flow", "sectorcode", "sectorname")


def is_country(recipient: Column, excluded: Sequence[str] = rules.NON_COUNTRY_RECIPIENTS) -> Column:
    """True for a named recipient that is not one of the non-country recipients."""
    return recipient.isNotNull() & ~recipient.isin(list(excluded))


def _recipient_levels(excluded: Sequence[str]) -> Column:
    """Recipient levels of a flow: its country (if any), its region (if known), World. Those that it lacks are NULL."""
    rec = F.col("recipient_display_short")
    region = F.col("recipient_region_display_complete_abb")

    def level(agg: int, name: Column, iso: Column) -> Column:
        return F.struct(
            F.lit(agg).alias("agg"), name.cast("string").alias("name"), iso.cast("string").alias("iso")
        )

    return F.array(
        F.when(is_country(rec, excluded), level(0, rec, F.col("recipient_iso"))),
        F.when(region.isNotNull() & (region != ""), level(1, region, F.lit(""))),
        level(1, F.lit(rules.WORLD), F.lit("")),
    )


def _donor_levels() -> Column:
    """Donor levels of a flow: the donor itself with its flags, each group whose flag is 1, World. Other groups are NULL."""
    no_flag = F.lit(None).cast("int")

    def level(agg: int, name: Column, flags: Sequence[Column]) -> Column:
        return F.struct(
            F.lit(agg).alias("agg"),
            name.cast("string").alias("name"),
            *[f.cast("int").alias(n) for f, n in zip(flags, _FLAG_COLUMNS)],
        )

    own = level(0, F.col("donor_display_short"), [F.col(c) for c in _FLAG_COLUMNS])
    groups = [
        ("donor_multilat", rules.MULTILATERAL_GROUP),
        ("donor_eu", rules.EU_GROUP),
        ("donor_private", rules.PRIVATE_GROUP),
        ("donor_bilat", rules.BILATERAL_GROUP),
    ]
    members = [
        F.when(F.col(flag) == 1, level(1, F.lit(label), [no_flag] * 4)) for flag, label in groups
    ]
    world = level(1, F.lit(rules.WORLD), [no_flag] * 4)
    return F.array(own, *members, world)


def fan_out(enriched: DataFrame, *also: str, excluded: Sequence[str] = rules.NON_COUNTRY_RECIPIENTS) -> DataFrame:
    """Each enriched flow once for each pair of a recipient level `r` and a donor level `d` that it belongs to.

    `also` names further columns to keep. Missing levels are dropped as rows, not in their arrays: that would take a
    function that Spark doesn't compile, and most of the time of the whole build.
    """
    kept = (*_DETAIL_KEYS, "commit", "disb", *also)
    levels = enriched.select(*kept, "donor_display_short", *_FLAG_COLUMNS, F.explode(_recipient_levels(excluded)).alias("r"))
    return levels.filter("r is not null").select(*kept, "r", F.explode(_donor_levels()).alias("d")).filter("d is not null")


def cube_rows(enriched: DataFrame, excluded: Sequence[str] = rules.NON_COUNTRY_RECIPIENTS) -> DataFrame:
    """All four quadrants of the enriched flows.

    A flow's own country and donor pair (quadrant 0, 0) is never summed, so it is passed on as it is.
    Only the other combinations of its levels are gathered: they meet many flows each, and stay few
    however many flows there are. Amounts are taken apart before a flow is fanned out, so
    that they are added up as integers.
    """
    parts = {name: money_parts(amount) for amount, name in (("commit", "__commit"), ("disb", "__disb"))}
    apart = enriched.withColumns({f"{name}{i}": part for name, both in parts.items() for i, part in enumerate(both)})
    fanned = fan_out(apart, *(f"{name}{i}" for name in parts for i in range(2)), excluded=excluded)
    summed = (
        fanned.filter((F.col("r.agg") == 1) | (F.col("d.agg") == 1))
        .groupBy(
            F.col("r.name").alias("recipient_display_short"),
            F.col("r.iso").alias("recipient_iso"),
            F.col("r.agg").alias("recipientagg"),
            F.col("d.name").alias("donor_display_short"),
            F.col("d.agg").alias("donoragg"),
            *[F.col(f"d.{c}").alias(c) for c in _FLAG_COLUMNS],
            *_DETAIL_KEYS,
        )
        .agg(*(parts_sum(F.col(f"__{amount}0"), F.col(f"__{amount}1")).alias(amount) for amount in ("commit", "disb")))
    )
    single = enriched.filter(is_country(F.col("recipient_display_short"), excluded)).withColumns(
        {"recipientagg": F.lit(0), "donoragg": F.lit(0)} | {c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in ("commit", "disb")}
    )
    columns = ("recipient_display_short", "recipient_iso", "donor_display_short", *_DETAIL_KEYS, "recipientagg", "donoragg", "commit", "disb")
    return single.select(*columns).union(summed.select(*columns))


def geo_crosswalk(map_shapes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each map shape with the standard name its colour comes from.

    One row per shape and matching alias row (exact spelling); a shape without an alias
    row gets a NULL standard name, with no fallback to the shape's own name.
    """
    shapes = map_shapes.select("iso_a2", "name_long")
    return lookup(
        shapes, distinct_aliases(aliases), [("name_long", "cname_merge")], [("country_display_short", "country_display_short")]
    )


def assemble_cube(
    enriched: DataFrame,
    crosswalk: DataFrame,
    year_floor: int | None = rules.YEAR_FLOOR,
    excluded: Sequence[str] = rules.NON_COUNTRY_RECIPIENTS,
) -> DataFrame:
    """Stack the four quadrants and finish the cube columns.

    Each row gets the map code of every shape whose alias points at its recipient (a
    standard name reached by two shapes repeats the row; none gives NULL), region codes
    become display names, years up to `year_floor` are dropped and sector codes become
    top-sector bands. Equal rows are never merged.
    """
    if year_floor is not None:
        enriched = enriched.filter(F.col("year") > year_floor)
    stacked = cube_rows(enriched, excluded)
    coded = lookup(
        stacked,
        crosswalk,
        [("recipient_display_short", "country_display_short")],
        [("iso_a2", "recipient_isocc")],
    )
    return coded.select(
        recode_region("recipient_display_short").alias("recipient_display_short"),
        "recipient_isocc",
        "donor_display_short",
        "year",
        "flow",
        sector_band("sectorcode").alias("topsec"),
        "sectorname",
        "recipientagg",
        "donoragg",
        "commit",
        "disb",
    ).select(*CUBE_COLUMNS)
