"""The hand-made fixture against results derived by hand from the cube definition."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from flowcube.operators import maps
from flowcube.operators.selections import Selection, country_map, country_map_breaks, yearly_trend
from flowcube.plans.frames import cube_frames


@pytest.fixture(scope="module")
def frames(spark):
    return cube_frames(golden.inputs(spark))


def test_stage_sizes(frames):
    assert frames.flows.count() == 10
    assert frames.enriched.count() == 10
    assert frames.cube.count() == 79
    quadrants = {
        (r.recipientagg, r.donoragg): r["count"]
        for r in frames.cube.groupBy("recipientagg", "donoragg").count().collect()
    }
    assert quadrants == {(0, 0): 7, (0, 1): 17, (1, 0): 16, (1, 1): 39}


def test_default_trend(frames):
    rows = [tuple(r) for r in yearly_trend(frames.cube).collect()]
    assert rows == [
        (2019, Decimal("30000.00"), "$30 Thousand"),
        (2020, Decimal("1206000000.00"), "$1.21 Billion"),
        (2021, Decimal("7253000.00"), "$7.25 Million"),
        (2022, Decimal("0.00"), "$0"),
    ]


@pytest.mark.parametrize(
    "funder, recipients, expected",
    [
        ("EU Members and Institutions", ("World",), {2019: 30000, 2020: 2000000, 2021: 251000}),
        ("World", ("Sub-Saharan Africa",), {2019: 30000, 2020: 6000000, 2021: 250000}),
        ("Private Donors", ("World",), {2020: 4000000}),
        ("World", ("E&E",), {2021: 7000000}),
        ("World", ("World", "Kenya"), {2019: 30000, 2020: 1208000000, 2021: 7503000, 2022: 0}),
    ],
)
def test_selected_trends(frames, funder, recipients, expected):
    got = {r.year: r.totalaid for r in yearly_trend(frames.cube, Selection(funder=funder, recipients=recipients)).collect()}
    assert got == {y: Decimal(v) for y, v in expected.items()}


def test_default_map(spark, frames):
    shapes = golden.inputs(spark).map_shapes
    rows = {r.name_long: (r.totalaid, r.amtlbl, r.bin, r.color) for r in country_map(frames.cube, shapes).collect()}
    assert rows["Uncoded Territory"][:3] == (Decimal("2000.00"), "$2 Thousand", 1)
    assert rows["Namibia"][:3] == (Decimal("30000.00"), "$30 Thousand", 2)
    assert rows["Kenya"][:3] == (Decimal("2250000.00"), "$2.25 Million", 3)
    assert rows["Ukraine"][:3] == (Decimal("7000000.00"), "$7 Million", 4)
    assert rows["Vietnam"][:3] == (Decimal("1200000000.00"), "$1.2 Billion", 5)
    assert rows["Peru"] == (None, None, None, "lightgray")
    breaks = country_map_breaks(frames.cube, shapes).first().breaks
    assert breaks == [2000.0, 24400.0, 1362000.0, 4150000.0, 245600000.0, 1200000000.0]
    legend = maps.map_legend(country_map_breaks(frames.cube, shapes)).orderBy("bin").collect()
    assert [r.bin for r in legend] == [1, 2, 3, 4, 5]
    assert legend[0].label == "2000 - 24400"
    assert legend[4].color == "#08519C"


def test_donor_order(frames):
    ranks = {r.donor_display_short: r.rank for r in frames.donor_order().collect()}
    assert ranks == {
        "World": -5,
        "Multilateral": -4,
        "Bilateral Donors": -3,
        "Private Donors": -2,
        "Denmark": 1,
        "EU Members and Institutions": 2,
        "South Korea": 3,
        "United Kingdom": 4,
        "EU Institutions": 5,
        "Acme Foundation": 6,
    }


def test_never_sum_the_whole_cube_but_world_is_the_total(frames):
    world = frames.cube.filter("recipient_display_short = 'World' AND donor_display_short = 'World'")
    scaled = golden.transactions(frames.cube.sparkSession).filter("year > 1999").agg(
        F.sum(F.coalesce("usd_commitment_defl", F.lit(0.0)) * 1e6)
    )
    assert float(world.agg(F.sum("commit")).first()[0]) == pytest.approx(scaled.first()[0])
