"""The values that the dashboard's five selection lists offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcube import rules

FACETS = {
    "funder": "donor_display_short",
    "recipient": "recipient_display_short",
    "flow": "flow",
    "topsec": "topsec",
    "sectorname": "sectorname",
}
_WITH_ALL = ("flow", "topsec", "sectorname")


def offered_values(cube: DataFrame) -> DataFrame:
    """The values that occur in each year: year, facet, value."""
    pairs = [F.struct(F.lit(facet).alias("facet"), F.col(column).alias("value")) for facet, column in FACETS.items()]
    return cube.select("year", F.explode(F.array(*pairs)).alias("f")).select("year", "f.facet", "f.value").distinct()


def ordered_choices(offered: DataFrame, donor_order: DataFrame) -> DataFrame:
    """The values of the five lists in display order: facet, value, position (from 1).

    `offered` has facet and value, repeats allowed. Funders follow the donor display order;
    recipients are sorted; flows, top sectors and sub-sectors start with `All` and are then sorted. Sorting is by binary
    string order with a NULL value listed once, last. One window for each list, over its distinct values.
    """
    everything = offered.sparkSession.createDataFrame([(f, rules.ALL) for f in _WITH_ALL], "facet string, value string")
    listed = offered.select("facet", "value").distinct().withColumn("own", F.lit(1)).union(everything.withColumn("own", F.lit(0)))
    ranks = donor_order.select(F.lit("funder").alias("of"), F.col("donor_display_short").alias("donor"), "rank")
    values = listed.join(ranks, (listed["facet"] == ranks["of"]) & listed["value"].eqNullSafe(ranks["donor"]), "left")
    order = Window.partitionBy("facet").orderBy("own", F.col("rank").asc_nulls_last(), F.col("value").asc_nulls_last())
    return values.select("facet", "value", F.row_number().over(order).cast("int").alias("position"))
