"""Lookup tables made fit for a cube that adds up: one row per key, and no gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NAME = "country_display_short"
ATTRIBUTES = ("eu", "iso_code", "region_display_complete_abb")


def complete_country_years(country_years: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each country's attributes for every year from the first to the last in either table.

    An attribute that a year lacks (NULL or empty text) is that of the nearest earlier year that has
    it, or else of the nearest later one. If a year has several values, the one of most years of that country counts, and
    the smallest of equally frequent ones. `filled` says whether any attribute comes from another year. Names
    compare exactly.
    """
    years = country_years.select("year").union(transactions.select("year")).agg(F.min("year").alias("first"), F.max("year").alias("last"))
    names = country_years.select(NAME).distinct()
    # One row for each country, with the two years beside it.
    grid = names.join(years).select(NAME, F.explode(F.sequence("first", "last")).alias("year"))
    for attribute in ATTRIBUTES:
        grid = grid.join(_usual_values(country_years, attribute), [NAME, "year"], "left")
    past = Window.partitionBy(NAME).orderBy("year")
    ahead = past.rowsBetween(0, Window.unboundedFollowing)

    def filled(attribute: str) -> Column:
        return F.coalesce(F.last(attribute, ignorenulls=True).over(past), F.first(attribute, ignorenulls=True).over(ahead))

    whole = grid.select("*", *(filled(a).alias(f"filled_{a}") for a in ATTRIBUTES))
    from_elsewhere = F.lit(False)
    for a in ATTRIBUTES:
        from_elsewhere = from_elsewhere | (F.col(a).isNull() & F.col(f"filled_{a}").isNotNull())
    return whole.select(NAME, "year", *(F.col(f"filled_{a}").alias(a) for a in ATTRIBUTES), from_elsewhere.alias("filled"))


def _usual_values(country_years: DataFrame, attribute: str) -> DataFrame:
    """One value of an attribute for each country and year that has any."""
    value = F.col(attribute)
    known = country_years.filter(value.isNotNull() & (value.cast("string") != "")).select(NAME, "year", value).distinct()
    often = F.count("*").over(Window.partitionBy(NAME, attribute))
    ranked = known.withColumn("best", F.struct((-often).alias("rarity"), value.alias("value")))
    return ranked.groupBy(NAME, "year").agg(F.min("best")["value"].alias(attribute))


def single_aliases(aliases: DataFrame) -> DataFrame:
    """One standard name for each spelling: the spelling itself if it is one of them, or else the first by binary order."""
    known = aliases.filter(F.col(NAME).isNotNull())
    itself = F.max(F.col(NAME) == F.col("cname_merge"))
    return known.groupBy("cname_merge").agg(itself.alias("own"), F.min(NAME).alias("first")).select(
        "cname_merge", F.when(F.col("own"), F.col("cname_merge")).otherwise(F.col("first")).alias(NAME)
    )


def single_shapes(map_shapes: DataFrame, aliases: DataFrame) -> DataFrame:
    """One map shape for each standard name that `aliases` lead to: the one with the first code by binary order."""
    led = map_shapes.filter("iso_a2 is not null").join(aliases, F.col("name_long") == F.col("cname_merge"))
    return led.groupBy(NAME).agg(F.min(F.struct("iso_a2", "name_long")).alias("shape")).select("shape.*")
