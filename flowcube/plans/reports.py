"""Analytical reports over the cube and its stages.

Every report is one or two aggregations of the cube (or of the enriched flows),
with window functions only over dimension-sized partitions (one funder's years, one
year's donors, one recipient's donors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.functions import money_label, money_sum, recode_region
from flowcube.operators.cube import is_country
from flowcube.operators.feed import latest_versions
from flowcube.operators.spread import spread_regional_money as spread_op
from flowcube.plans.build import single_rows
from flowcube.plans.frames import CubeFrames, cube_frames
from flowcube.plans.serving import open_cube
from flowcube.schemas import MONEY
from flowcube.sources.tables import load_inputs


def _frames(spark: SparkSession, tables_dir: str) -> CubeFrames:
    return cube_frames(load_inputs(spark, tables_dir))


def _to_world(cube: DataFrame) -> DataFrame:
    """Cube rows to all recipients together, with the donor label as `funder`."""
    return cube.filter(F.col("recipient_display_short") == rules.WORLD).withColumnRenamed(
        "donor_display_short", "funder"
    )


def _from_world(cube: DataFrame) -> DataFrame:
    return cube.filter(F.col("donor_display_short") == rules.WORLD)


def funder_trends(cube: DataFrame) -> DataFrame:
    """Yearly commitments of every funder to all recipients: funder, year, totalaid, amtlbl."""
    return (
        _to_world(cube)
        .groupBy("funder", "year")
        .agg(money_sum("commit").alias("totalaid"))
        .select("funder", "year", "totalaid", money_label("totalaid").alias("amtlbl"))
    )


def all_funder_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend chart of every funder (single donor or group) to all recipients."""
    return funder_trends(open_cube(spark, tables_dir).rows())


def all_recipient_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend chart of every recipient (country or group) from all donors."""
    return (
        _from_world(open_cube(spark, tables_dir).rows())
        .groupBy("recipient_display_short", "year")
        .agg(money_sum("commit").alias("totalaid"))
        .select("recipient_display_short", "year", "totalaid", money_label("totalaid").alias("amtlbl"))
    )


def funder_sector_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly commitments of every funder to all recipients by top sector."""
    return (
        _to_world(open_cube(spark, tables_dir).rows("flow", "topsec"))
        .groupBy("funder", "topsec", "year")
        .agg(money_sum("commit").alias("totalaid"))
    )


def funder_flow_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly commitments of every funder to all recipients by type of funding."""
    return (
        _to_world(open_cube(spark, tables_dir).rows("flow", "topsec"))
        .groupBy("funder", "flow", "year")
        .agg(money_sum("commit").alias("totalaid"))
    )


def recipient_sector_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly commitments from all donors to every recipient by top sector."""
    return (
        _from_world(open_cube(spark, tables_dir).rows("flow", "topsec"))
        .groupBy("recipient_display_short", "topsec", "year")
        .agg(money_sum("commit").alias("totalaid"))
    )


def commitment_vs_disbursement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commitments and disbursements of every funder to all recipients, per year."""
    return (
        _to_world(open_cube(spark, tables_dir).rows())
        .groupBy("funder", "year")
        .agg(money_sum("commit").alias("commit"), money_sum("disb").alias("disb"))
    )


def payout_ratio(totals: DataFrame) -> DataFrame:
    """Disbursements over commitments of `totals` (funder, year, commit, disb); NULL where nothing was committed."""
    ratio = F.when(F.col("commit") != 0, F.col("disb").cast("double") / F.col("commit").cast("double"))
    return totals.select("funder", "year", ratio.alias("ratio"))


def disbursement_ratio_by_funder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of its yearly commitments each funder paid out."""
    return payout_ratio(commitment_vs_disbursement(spark, tables_dir))


def concentration(cube: DataFrame) -> DataFrame:
    """Per recipient and year, the largest single donor's share of commitments and the sum of all squared shares.

    Only donors with a positive sum count. Without any, the three results are NULL. On ties the
    first donor by name is the largest.
    """
    keys = ["recipient_display_short", "year"]
    single = cube.filter((F.col("donoragg") == 0) & F.col("donor_display_short").isNotNull())
    donors = single.groupBy(*keys, "donor_display_short").agg(money_sum("commit").alias("amount"))
    positive = F.when(F.col("amount") > 0, F.col("amount"))
    totals = donors.select(*keys, "donor_display_short", positive.alias("amount")).withColumn(
        "share", F.col("amount").cast("double") / F.sum("amount").over(Window.partitionBy(*keys)).cast("double")
    )
    by_amount = F.when(F.col("amount").isNotNull(), F.struct((-F.col("amount")).alias("a"), F.col("donor_display_short").alias("d")))
    return totals.groupBy(*keys).agg(
        F.min_by("donor_display_short", by_amount).alias("top_donor"),
        F.max("share").alias("top_share"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
    )


def donor_concentration_by_recipient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each recipient depends on one donor, year by year."""
    return concentration(open_cube(spark, tables_dir).rows())


def funder_total_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total commitments of every funder over all cube years, with the money label."""
    return (
        _to_world(open_cube(spark, tables_dir).rows())
        .groupBy("funder")
        .agg(money_sum("commit").alias("totalaid"))
        .select("funder", "totalaid", money_label("totalaid").alias("amtlbl"))
    )


def cumulative_commitments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each funder's yearly commitments to all recipients."""
    t = funder_trends(open_cube(spark, tables_dir).rows())
    w = Window.partitionBy("funder").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return t.select("funder", "year", "totalaid", F.sum("totalaid").over(w).cast(MONEY).alias("running_total"))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each funder's yearly commitments against its previous reported year (gaps not filled)."""
    t = funder_trends(open_cube(spark, tables_dir).rows())
    w = Window.partitionBy("funder").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("totalaid").over(w)
    return t.select(
        "funder",
        "year",
        "totalaid",
        prev_year.cast("int").alias("prev_year"),
        prev_total.alias("prev_total"),
        (F.col("totalaid") - prev_total).cast(MONEY).alias("change"),
    )


def _top(df: DataFrame, part: str, item: str, n: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.col("totalaid").desc(), F.col(item).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def top_recipients_by_funder(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every funder, the countries that received the most over all cube years (top n)."""
    cube = open_cube(spark, tables_dir).rows()
    totals = (
        cube.filter((F.col("recipientagg") == 0) & F.col("donor_display_short").isNotNull())
        .groupBy(F.col("donor_display_short").alias("funder"), "recipient_display_short")
        .agg(money_sum("commit").alias("totalaid"))
    )
    return _top(totals, "funder", "recipient_display_short", n).select(
        "funder", "rank", "recipient_display_short", "totalaid"
    )


def top_funders_by_recipient(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every recipient, the single donors that committed the most over all cube years."""
    cube = open_cube(spark, tables_dir).rows()
    totals = (
        cube.filter((F.col("donoragg") == 0) & F.col("donor_display_short").isNotNull())
        .groupBy("recipient_display_short", "donor_display_short")
        .agg(money_sum("commit").alias("totalaid"))
    )
    return _top(totals, "recipient_display_short", "donor_display_short", n).select(
        "recipient_display_short", "rank", "donor_display_short", "totalaid"
    )


def funder_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table of single donors by yearly commitments to all recipients (ties share a rank)."""
    cube = open_cube(spark, tables_dir).rows()
    totals = (
        cube.filter(
            (F.col("recipient_display_short") == rules.WORLD)
            & (F.col("donoragg") == 0)
            & F.col("donor_display_short").isNotNull()
        )
        .groupBy("year", "donor_display_short")
        .agg(money_sum("commit").alias("totalaid"))
    )
    w = Window.partitionBy("year").orderBy(F.col("totalaid").desc())
    return totals.select("year", "donor_display_short", "totalaid", F.rank().over(w).cast("int").alias("rank"))


def funder_recipient_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly commitments and disbursements for every funder and recipient pair."""
    return (
        open_cube(spark, tables_dir)
        .rows().groupBy("donor_display_short", "recipient_display_short", "year")
        .agg(money_sum("commit").alias("commit"), money_sum("disb").alias("disb"))
    )


def group_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World against the sum of the three class groups, per recipient and year.

    The gap is nonzero only through flows whose multilateral or private flag is unknown.
    """
    cube = open_cube(spark, tables_dir).rows()
    donor = F.col("donor_display_short")
    classes = [rules.MULTILATERAL_GROUP, rules.PRIVATE_GROUP, rules.BILATERAL_GROUP]
    summed = (
        cube.filter(F.col("donoragg") == 1)
        .groupBy("recipient_display_short", "year")
        .agg(
            F.count(F.when(donor == rules.WORLD, 1)).alias("__world_rows"),
            money_sum(F.when(donor == rules.WORLD, F.col("commit"))).alias("world"),
            money_sum(F.when(donor.isin(classes), F.col("commit"))).alias("classified"),
        )
        .filter(F.col("__world_rows") > 0)
    )
    return summed.select(
        "recipient_display_short",
        "year",
        "world",
        "classified",
        (F.col("world") - F.col("classified")).cast(MONEY).alias("gap"),
    )


def unallocated_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, World commitments against the country rows: money to regions or unspecified."""
    rec = F.col("recipient_display_short")
    summed = (
        _from_world(open_cube(spark, tables_dir).rows())
        .groupBy("year")
        .agg(
            F.count(F.when(rec == rules.WORLD, 1)).alias("__world_rows"),
            money_sum(F.when(rec == rules.WORLD, F.col("commit"))).alias("world_total"),
            money_sum(F.when(F.col("recipientagg") == 0, F.col("commit"))).alias("country_total"),
        )
        .filter(F.col("__world_rows") > 0)
    )
    return summed.select(
        "year",
        "world_total",
        "country_total",
        (F.col("world_total") - F.col("country_total")).cast(MONEY).alias("unallocated"),
    )


def donor_count_by_recipient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct single donors per recipient and year."""
    return (
        open_cube(spark, tables_dir)
        .rows().filter(F.col("donoragg") == 0)
        .groupBy("recipient_display_short", "year")
        .agg(F.countDistinct("donor_display_short").alias("donors"))
    )


def unmapped_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country recipients whose money has no map shape, with those commitments from all donors."""
    return (
        _from_world(open_cube(spark, tables_dir).rows())
        .filter((F.col("recipientagg") == 0) & F.col("recipient_isocc").isNull())
        .groupBy("recipient_display_short")
        .agg(money_sum("commit").alias("commit"))
    )


def new_and_lapsed_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and year, single donors that start or stop funding it.

    A donor is active for a country in a year when a country row exists for them.
    Years run from the cube's first year + 1 to its last; the comparison is a self join
    of the active set shifted by one year.
    """
    cube = open_cube(spark, tables_dir).rows()
    bounds = cube.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return cube.sparkSession.createDataFrame(
            [], "recipient_display_short string, year int, donor_display_short string, status string"
        )
    active = (
        cube.filter(
            (F.col("recipientagg") == 0) & (F.col("donoragg") == 0) & F.col("donor_display_short").isNotNull()
        )
        .select("recipient_display_short", "donor_display_short", "year")
        .distinct()
    )
    now = active.select(
        F.col("recipient_display_short").alias("r"),
        F.col("donor_display_short").alias("d"),
        F.col("year").alias("y"),
        F.lit(True).alias("now"),
    )
    before = active.select(
        F.col("recipient_display_short").alias("r"),
        F.col("donor_display_short").alias("d"),
        (F.col("year") + 1).alias("y"),
        F.lit(True).alias("before"),
    )
    both = now.join(before, ["r", "d", "y"], "full_outer").filter(F.col("y").between(bounds.lo + 1, bounds.hi))
    status = F.when(F.col("now").isNull(), F.lit("lapsed")).when(F.col("before").isNull(), F.lit("new"))
    return both.select(
        F.col("r").alias("recipient_display_short"),
        F.col("y").cast("int").alias("year"),
        F.col("d").alias("donor_display_short"),
        status.alias("status"),
    ).filter(F.col("status").isNotNull())


# ---------------------------------------------------------------------------
# Reports on the flows before the cube


def donor_classes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class groups of each standard donor per year, with their commitments."""
    return (
        _frames(spark, tables_dir)
        .enriched.groupBy(
            "donor_display_short", "year", "donor_multilat", "donor_private", "donor_eu", "donor_bilat"
        )
        .agg(money_sum("commit").alias("commit"))
    )


def recipient_year_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipient's ISO code and region per year as the cube uses them."""
    e = _frames(spark, tables_dir).enriched
    region = F.col("recipient_region_display_complete_abb")
    return (
        e.groupBy(
            "recipient_display_short",
            "year",
            "recipient_iso",
            region.alias("region"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "recipient_display_short",
            "year",
            "recipient_iso",
            "region",
            recode_region("region").alias("region_name"),
            "rows",
        )
    )


def excluded_recipient_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money not allocated to a country, per non-country recipient and year (after the floor)."""
    e = _frames(spark, tables_dir).enriched
    rec = F.col("recipient_display_short")
    return (
        e.filter((F.col("year") > rules.YEAR_FLOOR) & ~is_country(rec))
        .groupBy("recipient_display_short", "year")
        .agg(money_sum("commit").alias("commit"), money_sum("disb").alias("disb"))
    )


def eu_group_members_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors counted in the EU group in each year, with their commitments."""
    e = _frames(spark, tables_dir).enriched
    return (
        e.filter((F.col("year") > rules.YEAR_FLOOR) & (F.col("donor_eu") == 1))
        .groupBy("year", "donor_display_short")
        .agg(money_sum("commit").alias("commit"))
    )


def mixed_class_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard donors reported under more than one (multilat, private) pair."""
    flows = _frames(spark, tables_dir).flows
    pairs = flows.groupBy("donor_display_short", "multilat", "private").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("donor_display_short")
        .agg(F.count(F.lit(1)).cast("int").alias("pairs"), F.sum("n").cast("long").alias("rows"))
        .filter(F.col("pairs") > 1)
    )


def approx_distinct_donors(spark: SparkSession, tables_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct standard donors per recipient and year (HyperLogLog sketch, near exact for small sets)."""
    flows = _frames(spark, tables_dir).flows
    return (
        flows.filter(F.col("year") > rules.YEAR_FLOOR)
        .groupBy("recipient_display_short", "year")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("donor_display_short", log2_buckets)).cast("double").alias("donors"))
    )


def sector_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sector code of the transactions with its top-sector band and row count."""
    from flowcube.functions import sector_band

    tx = load_inputs(spark, tables_dir).transactions
    return (
        tx.groupBy("sector_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("sector_code", sector_band("sector_code").alias("topsec"), "rows")
    )


def spread_regional_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly commitments of each country with its share of regional and unspecified money, each record counted once."""
    inputs = load_inputs(spark, tables_dir)
    enriched = cube_frames(single_rows(inputs, latest_versions(inputs.transactions))).enriched
    return spread_op(enriched.filter(F.col("year") > rules.YEAR_FLOOR))
