"""Edge cases of the column functions and small operators."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube import rules, schemas
from flowcube.functions import money_label, private_flag, scale_amount, sector_band
from flowcube.operators import maps
from flowcube.operators.clean import aggregate_flows, classify_transactions

LABELS = [
    ("-2500000", "$-2500000"),
    ("2.5", "$2"),
    ("1000", "$1000"),
    ("1001", "$1 Thousand"),
    ("1125", "$1.12 Thousand"),
    ("999998", "$1000 Thousand"),
    ("999999", "$999999"),
    ("999999.5", "$1 Million"),
    ("999999999", "$999999999"),
    ("1000000000", "$1 Billion"),
]


def test_money_labels(spark):
    df = spark.createDataFrame([(Decimal(v),) for v, _ in LABELS] + [(None,)], T.StructType([T.StructField("t", schemas.MONEY)]))
    got = [r.l for r in df.select(money_label("t").alias("l")).collect()]
    assert got == [label for _, label in LABELS] + [None]


def test_sector_bands(spark):
    codes = [99, 100, 199, 200, 299, 300, 399, 400, 499, 500, 699, 700, 899, 900, 1000, None]
    df = spark.createDataFrame([(c,) for c in codes], "c int")
    got = [r.b for r in df.select(sector_band("c").alias("b")).collect()]
    bands = [b for _, _, b in rules.SECTOR_BANDS]
    other = rules.OTHER_SECTOR_BAND
    assert got == [other] + [b for b in bands[:4] for _ in (0, 1)] + [bands[4]] * 2 + [bands[5]] * 2 + [other, other, None]


def test_nan_is_missing_and_scaling_rounds_to_cents(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (0.0000005,)], "x double")
    got = [r.a for r in df.select(scale_amount("x").alias("a")).collect()]
    assert got == [Decimal("1000000.00"), None, None, Decimal("0.50")]


def test_private_flag_rules(spark):
    rows = [(6, "Denmark"), (None, "Korea"), (6, "Acme"), (None, "Acme"), (6, None), (1, "Acme")]
    df = spark.createDataFrame(rows, "b int, d string")
    got = [r.p for r in df.select(private_flag("b", "d").alias("p")).collect()]
    assert got == [0, 0, 1, None, None, 0]


def test_nan_and_null_sum_to_zero_in_a_group(spark):
    rows = [(1, 2020, "K", "D", "Grants", 110, "E", 1.0, float("nan"), 1), (2, 2020, "K", "D", "Grants", 110, "E", float("nan"), None, 1)]
    tx = spark.createDataFrame(
        [(i, None, y, r, d, None, f, None, None, disb, com, sc, sn, b) for i, y, r, d, f, sc, sn, com, disb, b in rows],
        schemas.TRANSACTIONS,
    )
    out = aggregate_flows(classify_transactions(tx), drop_zero=False).collect()
    assert [(r.commit, r.disb) for r in out] == [(Decimal("1000000.00"), Decimal("0.00"))]


def _shape_map(spark, totals):
    shapes = spark.createDataFrame([(f"C{i}", f"Shape {i}") for i in range(len(totals))], schemas.MAP_SHAPES)
    t = spark.createDataFrame(
        [(f"C{i}", None if v is None else Decimal(v)) for i, v in enumerate(totals)],
        T.StructType([T.StructField("recipient_isocc", T.StringType()), T.StructField("totalaid", schemas.MONEY)]),
    )
    m = maps.shape_maps(t, None, shapes)
    return m, {r.name_long: r for r in m.collect()}


def test_values_on_breaks(spark):
    _, rows = _shape_map(spark, ["1", "2", "3", "4", "5", "6"])
    assert [rows[f"Shape {i}"].bin for i in range(6)] == [1, 2, 3, 4, 5, 5]


def test_tied_breaks_take_the_highest_class(spark):
    m, rows = _shape_map(spark, ["7", "7", "7"])
    assert {r.bin for r in rows.values()} == {5}
    legend = maps.map_legend(maps.map_breaks(m)).collect()
    assert len(legend) == 5


def test_no_data_is_gray_and_legend_empty(spark):
    m, rows = _shape_map(spark, [None, None])
    assert {(r.bin, r.color) for r in rows.values()} == {(None, "lightgray")}
    assert maps.map_legend(maps.map_breaks(m)).count() == 0


@pytest.mark.parametrize(
    "flows, expected",
    [(["All", "Loans"], 3), (["Loans", "Grants"], 2), ([], 0), (["Loans"], 1)],
)
def test_selection_lists(spark, flows, expected):
    from flowcube.operators.selections import Selection

    cube = spark.createDataFrame(
        [("World", "World", 2020, f, "T", "S", 0, 0, Decimal("1.00")) for f in ("Loans", "Grants", None)],
        "donor_display_short string, recipient_display_short string, year int, flow string, topsec string, "
        "sectorname string, recipientagg int, donoragg int, commit decimal(24,2)",
    )
    assert cube.filter(Selection(flows=tuple(flows)).predicate()).count() == expected
