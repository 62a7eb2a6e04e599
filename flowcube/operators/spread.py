"""Regional money shared out among countries, so that their totals can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.functions import money_sum
from flowcube.operators.cube import is_country


def spread_regional_money(enriched: DataFrame) -> DataFrame:
    """Each country's yearly commitments with its share of what its region, or no stated country, was given.

    The money of regional recipients is divided among the countries of their region, and that of unspecified ones among all
    countries, both in proportion to what each country was committed itself in that year. A country whose own
    sum isn't positive takes no share, and one without a region none of any region.
    Columns: recipient_display_short, year, region, own, from_region, from_unspecified, total.
    """
    name, region = F.col("recipient_display_short"), F.col("recipient_region_display_complete_abb")
    kind = (
        F.when(is_country(name), "country")
        .when(name.isin(list(rules.REGIONAL_RECIPIENT_REGIONS)), "regional")
        .otherwise("unspecified")
    )
    # From here on there is one row for each recipient and year, however many flows there are.
    sums = enriched.groupBy(name, "year", F.nullif(region, F.lit("")).alias("region")).agg(money_sum("commit").alias("own"))
    sums = sums.withColumn("kind", kind)
    taking = F.when((F.col("kind") == "country") & (F.col("own") > 0), F.col("own"))

    def share(of: str, *among: str) -> Column:
        group = Window.partitionBy(*among)
        given = F.sum(F.when(F.col("kind") == of, F.col("own"))).over(group).cast("double")
        return F.coalesce(given * taking.cast("double") / F.sum(taking).over(group).cast("double"), F.lit(0.0))

    from_region = F.when(F.col("region").isNotNull(), share("regional", "year", "region")).otherwise(0.0)
    shares = sums.select("*", from_region.alias("from_region"), share("unspecified", "year").alias("from_unspecified"))
    total = F.col("own").cast("double") + F.col("from_region") + F.col("from_unspecified")
    return shares.filter("kind = 'country'").select(
        name, "year", "region", "own", "from_region", "from_unspecified", total.alias("total")
    )
