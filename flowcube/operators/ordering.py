"""Display order of donors and the cube sorted by it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcube import rules


def _override(name, label: str, value: int, flag):
    """`value` for the label `label`, the flag itself for every other label, NULL for the NULL label."""
    return F.when(name == label, F.lit(value)).when(name != label, flag)


def donor_order(
    donor_flags: DataFrame,
    cube_donors: DataFrame,
    pinned: Mapping[str, int] = rules.PINNED_DONOR_RANKS,
) -> DataFrame:
    """Rank every donor label of the cube for display.

    `donor_flags` has (donor_display_short, multilat, private) rows of the enriched
    flows over all years; `cube_donors` has the cube's donor labels. Labels without flags (the
    groups) get NULL flags, and the EU group gets both flags 0. Labels are sorted by private flag, multilateral flag, then
    name (binary order, NULLs last); a donor with several flag pairs keeps its first row.
    The rank is the position in that order, then the pinned groups take their fixed
    negative ranks. The NULL label, which stands for flows without a donor name, has neither flags nor a rank
    and comes last. Columns: donor_display_short, donor_multilat, donor_private, rank.

    The ranking window has no partition: its input is one row per donor label, a
    dimension-sized table. The flag and label tables are derived, so adaptive execution
    picks the join strategy from their measured size.
    """
    triples = donor_flags.select(
        F.col("donor_display_short").alias("__donor"),
        F.col("multilat").alias("donor_multilat"),
        F.col("private").alias("donor_private"),
    ).distinct()
    labels = cube_donors.select("donor_display_short").distinct()
    joined = labels.join(triples, labels["donor_display_short"].eqNullSafe(triples["__donor"]), "left")
    name = F.col("donor_display_short")
    flagged = joined.select(
        name,
        _override(name, rules.EU_GROUP, 0, F.col("donor_multilat")).alias("donor_multilat"),
        _override(name, rules.EU_GROUP, 0, F.col("donor_private")).alias("donor_private"),
    )
    return _rank_labels(flagged, pinned)


def _rank_labels(flagged: DataFrame, pinned: Mapping[str, int]) -> DataFrame:
    """Keep each label's first flag pair in display order, number the labels, pin the groups."""
    name = F.col("donor_display_short")
    order = [
        F.col("donor_private").asc_nulls_last(),
        F.col("donor_multilat").asc_nulls_last(),
        name.asc_nulls_last(),
    ]
    first = flagged.withColumn(
        "__n", F.row_number().over(Window.partitionBy("donor_display_short").orderBy(*order))
    ).filter(F.col("__n") == 1)
    ranked = first.withColumn("__pos", F.row_number().over(Window.orderBy(*order)))
    pins = F.create_map(*[F.lit(x) for kv in pinned.items() for x in kv])
    rank = F.when(name.isNotNull(), F.coalesce(F.try_element_at(pins, name), F.col("__pos")))
    return ranked.select(
        "donor_display_short",
        F.col("donor_multilat").cast("int").alias("donor_multilat"),
        F.col("donor_private").cast("int").alias("donor_private"),
        rank.cast("int").alias("rank"),
    )


def donor_order_from_enriched(
    enriched: DataFrame,
    year_floor: int | None = rules.YEAR_FLOOR,
    pinned: Mapping[str, int] = rules.PINNED_DONOR_RANKS,
) -> DataFrame:
    """The donor order of the cube built from `enriched`, from one pass over the flows.

    One aggregation by (donor, multilat, private) over all years is turned into one
    stream of records: a flag record per donor and flag pair (a cube label when the
    donor has a flow after the year floor), and a label record for World and for each
    group whose flag is 1 on such a flow. Windows per name then keep the labels, give
    each label its flag records (or NULL flags when it has none), settle a donor with
    several flag pairs, and number the labels; there is no self-join, so the flows are
    scanned once.
    """
    recent = F.col("year") > year_floor if year_floor is not None else F.lit(True)
    recent = F.coalesce(recent, F.lit(False))
    summary = enriched.groupBy("donor_display_short", "donor_multilat", "donor_private").agg(
        F.max(recent).alias("__recent"),
        F.max(recent & F.coalesce(F.col("donor_eu") == 1, F.lit(False))).alias("__eu"),
    )
    rec = F.col("__recent")
    no_flag = F.lit(None).cast("int")

    def record(name, m, p, is_label, has_flags) -> Column:
        return F.struct(
            name.cast("string").alias("name"),
            m.cast("int").alias("m"),
            p.cast("int").alias("p"),
            is_label.alias("is_label"),
            F.lit(has_flags).alias("has_flags"),
        )

    def group(cond, label: str) -> Column:
        return F.when(cond, record(F.lit(label), no_flag, no_flag, F.lit(True), False))

    m, p = F.col("donor_multilat"), F.col("donor_private")
    records = summary.select(
        F.explode(
            F.filter(
                F.array(
                    record(F.col("donor_display_short"), m, p, rec, True),
                    group(rec, rules.WORLD),
                    group(rec & (m == 1), rules.MULTILATERAL_GROUP),
                    group(rec & (p == 1), rules.PRIVATE_GROUP),
                    group(rec & (m == 0) & (p == 0), rules.BILATERAL_GROUP),
                    group(F.col("__eu"), rules.EU_GROUP),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("r")
    ).select("r.*")
    by_name = Window.partitionBy("name")
    kept = records.withColumn("__label", F.max("is_label").over(by_name)).withColumn(
        "__flagged", F.max("has_flags").over(by_name)
    ).filter(F.col("__label") & (F.col("has_flags") | ~F.col("__flagged")))
    name = F.col("name")
    flagged = kept.select(
        name.alias("donor_display_short"),
        _override(name, rules.EU_GROUP, 0, F.col("m")).alias("donor_multilat"),
        _override(name, rules.EU_GROUP, 0, F.col("p")).alias("donor_private"),
    ).distinct()
    return _rank_labels(flagged, pinned)


def with_donor_rank(cube: DataFrame, order: DataFrame, name: str = "donor_rank") -> DataFrame:
    """Every cube row with the display rank of its donor (a NULL donor matches the NULL label).

    The donor order has one row per donor label; adaptive execution broadcasts it once
    its size is measured.
    """
    ranks = order.select(F.col("donor_display_short").alias("__donor"), F.col("rank").alias(name))
    joined = cube.join(ranks, cube["donor_display_short"].eqNullSafe(ranks["__donor"]), "left")
    return joined.drop("__donor")


def sort_cube_by_donor(cube: DataFrame, order: DataFrame) -> DataFrame:
    """The cube as the dashboard loads it: rows with their donor rank, sorted by that rank, rows without a donor last.

    The global sort is range-partitioned. Year, recipient and the rest of the key after the rank
    let it split the rows of a large donor such as World.
    """
    by_rank = F.col("donor_rank").asc_nulls_last()
    return with_donor_rank(cube, order).orderBy(by_rank, "year", "recipient_display_short", "flow", "sectorname")
