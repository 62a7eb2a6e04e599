"""Country maps: per-shape totals, quantile colour classes and legends.

A map gives every map shape the total of the country rows whose map code equals the
shape's code, where NULL matches NULL (every shape without a code shows the pooled
total of unmapped recipients). Class breaks are the type-7 (linear interpolation)
quantiles at 0, .2, .4, .6, .8 and 1 of the shape totals, rounded to three decimals;
a total's class is 1 plus the number of inner breaks at or below it.

Maps can be keyed (one map per funder, per selection, ...). Each key's map has one
row per shape, so the exact quantile of a key only ever holds a shape-table's worth
of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.functions import interval_label, money_label, money_sum

BREAK_TYPE = "decimal(27,3)"


def code_totals(country_rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of commitments per key and map code; all uncoded rows form one NULL-code group."""
    return country_rows.groupBy(*keys, "recipient_isocc").agg(money_sum("commit").alias("totalaid"))


def _break_array(totalaid: Column, probabilities: Sequence[float]) -> Column:
    return F.percentile(totalaid.cast("double"), F.array(*[F.lit(float(p)) for p in probabilities]))


def _rounded(breaks: Column) -> Column:
    return F.transform(breaks, lambda b: F.round(b, 3))


def _classify(totalaid: Column, breaks: Column, colors: Sequence[str]) -> tuple[Column, Column]:
    inner = [
        F.when(totalaid >= F.element_at(breaks, i + 1).cast(BREAK_TYPE), 1).otherwise(0)
        for i in range(1, len(colors))
    ]
    count = inner[0]
    for term in inner[1:]:
        count = count + term
    bin_ = F.when(totalaid.isNotNull() & breaks.isNotNull(), F.lit(1) + count).cast("int")
    palette = F.array(*[F.lit(c) for c in colors])
    color = F.when(bin_.isNull(), F.lit(rules.NO_DATA_COLOR)).otherwise(F.element_at(palette, bin_))
    return bin_, color


def shape_maps(
    totals: DataFrame,
    keys: DataFrame | None,
    shapes: DataFrame,
    key_cols: Sequence[str] = (),
    colors: Sequence[str] = rules.MAP_COLORS,
    probabilities: Sequence[float] = rules.BREAK_PROBABILITIES,
    match_null_codes: bool = True,
) -> DataFrame:
    """One map row per key and shape: iso_a2, name_long, totalaid, amtlbl, bin, color.

    With `match_null_codes`, shapes without a code show the pooled money of all recipients
    without one; otherwise they show no data.

    `totals` has key columns, recipient_isocc and totalaid; `keys` lists every key that
    needs a map (a key without totals gets all shapes with NULL totals). The map is
    keys x shapes rows by definition.
    """
    shape_rows = shapes.select("iso_a2", "name_long")
    if key_cols:
        grid = keys.select(*key_cols).distinct().crossJoin(shape_rows)
    else:
        grid = shape_rows
    t = totals.select(
        *[F.col(k).alias(f"__t{i}") for i, k in enumerate(key_cols)], "recipient_isocc", "totalaid"
    )
    cond = grid["iso_a2"].eqNullSafe(t["recipient_isocc"])
    for i, k in enumerate(key_cols):
        cond = cond & grid[k].eqNullSafe(t[f"__t{i}"])
    total = F.col("totalaid") if match_null_codes else F.when(F.col("iso_a2").isNotNull(), F.col("totalaid"))
    m = grid.join(t, cond, "left").select(*key_cols, "iso_a2", "name_long", total.alias("totalaid"))
    return colour_shapes(m, key_cols, colors, probabilities)


def colour_shapes(
    shape_totals: DataFrame,
    key_cols: Sequence[str] = (),
    colors: Sequence[str] = rules.MAP_COLORS,
    probabilities: Sequence[float] = rules.BREAK_PROBABILITIES,
) -> DataFrame:
    """Add amtlbl, bin and color to `shape_totals`, each key's map classed by the quantiles of its own totals."""
    breaks = _rounded(_break_array(F.col("totalaid"), probabilities).over(Window.partitionBy(*key_cols)))
    bin_, color = _classify(F.col("totalaid"), F.col("__brk"), colors)
    return shape_totals.withColumn("__brk", breaks).select(
        *shape_totals.columns, money_label("totalaid").alias("amtlbl"), bin_.alias("bin"), color.alias("color")
    )


def without_pooled_money(shape_rows: DataFrame) -> DataFrame:
    """A map with pooled money on its uncoded shapes, redrawn without it; default_bin keeps the former class."""
    own = F.when(F.col("iso_a2").isNotNull(), F.col("totalaid")).alias("totalaid")
    return colour_shapes(shape_rows.select("iso_a2", "name_long", own, F.col("bin").alias("default_bin")))


def map_breaks(
    shape_rows: DataFrame,
    key_cols: Sequence[str] = (),
    probabilities: Sequence[float] = rules.BREAK_PROBABILITIES,
) -> DataFrame:
    """Class breaks per key (array of rounded doubles) for keys with at least one total."""
    return (
        shape_rows.groupBy(*key_cols)
        .agg(_break_array(F.col("totalaid"), probabilities).alias("breaks"))
        .filter(F.col("breaks").isNotNull())
        .select(*key_cols, _rounded(F.col("breaks")).alias("breaks"))
    )


def total_breaks(
    totals: DataFrame,
    shapes: DataFrame,
    key_cols: Sequence[str],
    match_null_codes: bool = True,
    probabilities: Sequence[float] = rules.BREAK_PROBABILITIES,
) -> DataFrame:
    """The `map_breaks` of the maps that `shape_maps` makes of `totals`, without drawing them.

    A total counts once for each shape with its code, so the shapes are only counted.
    """
    drawn = shapes if match_null_codes else shapes.filter(F.col("iso_a2").isNotNull())
    codes = drawn.groupBy("iso_a2").agg(F.count(F.lit(1)).alias("__shapes"))
    found = totals.join(codes, totals["recipient_isocc"].eqNullSafe(codes["iso_a2"]))
    steps = F.array(*[F.lit(float(p)) for p in probabilities])
    breaks = found.groupBy(*key_cols).agg(F.percentile(F.col("totalaid").cast("double"), steps, F.col("__shapes")).alias("breaks"))
    return breaks.filter(F.col("breaks").isNotNull()).select(*key_cols, _rounded(F.col("breaks")).alias("breaks"))


def breaks_long(breaks: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """One row per break: pos from 0, p = pos / (breaks - 1), brk."""
    exploded = breaks.select(*key_cols, F.posexplode("breaks").alias("pos", "brk"))
    n = F.lit(len(rules.BREAK_PROBABILITIES) - 1)
    return exploded.select(
        *key_cols, F.col("pos").cast("int").alias("pos"), (F.col("pos") / n).alias("p"), "brk"
    )


def map_legend(
    breaks: DataFrame, key_cols: Sequence[str] = (), colors: Sequence[str] = rules.MAP_COLORS
) -> DataFrame:
    """Legend rows per key: bin, lo, hi, label "lo - hi" and colour, one per class.

    Every class is listed, also when tied breaks leave it empty.
    """
    palette = F.array(*[F.lit(c) for c in colors])
    rows = breaks.select(*key_cols, "breaks", F.explode(F.sequence(F.lit(1), F.lit(len(colors)))).alias("bin"))
    lo = F.element_at("breaks", F.col("bin"))
    hi = F.element_at("breaks", F.col("bin") + 1)
    return rows.select(
        *key_cols,
        F.col("bin").cast("int").alias("bin"),
        lo.alias("lo"),
        hi.alias("hi"),
        interval_label(lo, hi).alias("label"),
        F.element_at(palette, F.col("bin")).alias("color"),
    )


def occupied_classes(shape_rows: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct (bin, color) pairs in use, without the no-data class."""
    return shape_rows.filter(F.col("bin").isNotNull()).select(*key_cols, "bin", "color").distinct()
