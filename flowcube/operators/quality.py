"""Checks of the lookup tables that would silently multiply money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcube.operators.clean import distinct_aliases


class DimensionError(ValueError):
    """A lookup table has keys that would multiply money in the cube."""


def dimension_problems(aliases: DataFrame, country_years: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per lookup key that matches more than once: table_name, name, year, n.

    * name_aliases: a spelling with several distinct rows (after removing whole-row
      repeats); n counts them.
    * country_years: a (name, year) key on several rows; n counts the rows.
    * map_shapes: a standard name reached by several shapes through their alias rows;
      n counts the shapes.
    """
    a = (
        distinct_aliases(aliases)
        .groupBy("cname_merge")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit("name_aliases").alias("table_name"),
            F.col("cname_merge").alias("name"),
            F.lit(None).cast("int").alias("year"),
            "n",
        )
    )
    c = (
        country_years.groupBy("country_display_short", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit("country_years").alias("table_name"),
            F.col("country_display_short").alias("name"),
            F.col("year").cast("int").alias("year"),
            "n",
        )
    )
    m = (
        crosswalk.filter(F.col("country_display_short").isNotNull())
        .groupBy("country_display_short")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit("map_shapes").alias("table_name"),
            F.col("country_display_short").alias("name"),
            F.lit(None).cast("int").alias("year"),
            "n",
        )
    )
    return a.unionByName(c).unionByName(m).select(
        "table_name", "name", "year", F.col("n").cast("long").alias("n")
    )


def require_clean_dimensions(problems: DataFrame, shown: int = 20) -> None:
    """Raise DimensionError naming the offending keys when `problems` has any row."""
    sample = problems.limit(shown).collect()
    if sample:
        listed = "; ".join(f"{r.table_name}: {r.name!r} year={r.year} n={r.n}" for r in sample)
        raise DimensionError(f"lookup keys would multiply money: {listed}")
