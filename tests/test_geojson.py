"""Maps as GeoJSON: geometries from well-known text, and the files (all shapes are made up for the test)."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowcube.functions.geojson import geometry_json, vertices
from flowcube.plans.dashboard import write_funder_maps
from flowcube.workspace import run_folder

RING = [[0, 0], [4, 0], [4, 4], [0, 0]]
GEOMETRIES = {
    "POINT (30 10)": ("Point", [30, 10]),
    "linestring(30 10,10 30.50)": ("LineString", [[30, 10], [10, 30.5]]),
    " POLYGON ((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 2 2, 1 1)) ": ("Polygon", [RING, [[1, 1], [2, 1], [2, 2], [1, 1]]]),
    "MULTIPOINT (10 40, 40 30)": ("MultiPoint", [[10, 40], [40, 30]]),
    "MULTIPOINT ((10 40), (40 30))": ("MultiPoint", [[10, 40], [40, 30]]),
    "MULTILINESTRING ((0 0, 4 0), (1 1, 2 1, 3 3))": ("MultiLineString", [[[0, 0], [4, 0]], [[1, 1], [2, 1], [3, 3]]]),
    "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0)), ((0 0, 4 0, 4 4, 0 0)))": ("MultiPolygon", [[RING], [RING]]),
    "POINT (-.5 +1.e-3)": ("Point", [-0.5, 0.001]),
    "POINT (007.250 -00)": ("Point", [7.25, 0]),
}
UNREADABLE = [None, "", "POLYGON", "POLYGON (0 0, 1 1)", "POLYGON ((0 0, 4 0, 4", "POINT (1 2 3)", "POINT (1)", "POINT (1 x)", "POINT (1 2) x", "CIRCLE (1 2)"]


def test_geometries(spark):
    texts = [*GEOMETRIES, *UNREADABLE]
    rows = spark.createDataFrame([(t,) for t in texts], "wkt string").select("wkt", geometry_json("wkt").alias("g")).collect()
    got = {r.wkt: r.g and json.loads(r.g) for r in rows}
    assert got == {t: {"type": kind, "coordinates": c} for t, (kind, c) in GEOMETRIES.items()} | dict.fromkeys(UNREADABLE)


def test_a_ring_may_have_very_many_vertices(spark):
    text = "POLYGON ((" + ", ".join(f"{i}.25 -{i}" for i in range(200_000)) + "))"
    coordinates = F.get_json_object(geometry_json("wkt"), "$.coordinates")
    points = spark.createDataFrame([(text,)], "wkt string").select(vertices(coordinates).alias("p")).first().p
    assert points == [[i + 0.25, -i] for i in range(200_000)]


@pytest.mark.parametrize("funder", ['Côte "d\'Or" / Fund, 50%', "World"])
def test_one_valid_file_for_each_funder(spark, funder):
    shapes = spark.createDataFrame([("Peru", "POINT (1 2)"), ("Åland", "none")], "name_long string, geometry_wkt string")
    maps = spark.createDataFrame(
        [(f, code, name, money, None, "gray") for f in (funder, "Other") for code, name, money in (("PE", "Peru", Decimal("12345678901234567890.10")), (None, "Åland", None))],
        "funder string, iso_a2 string, name_long string, totalaid decimal(24,2), amtlbl string, color string",
    )
    folder = run_folder(spark, "maps")
    write_funder_maps(maps, shapes, folder)
    found = [json.loads(p.read_text("utf-8"), parse_float=Decimal) for p in Path(folder.removeprefix("file:")).glob("*/map.geojson")]
    assert len(found) == 2 and {m["type"] for m in found} == {"FeatureCollection"}
    (own,) = (m["features"] for m in found if m["features"][0]["properties"]["funder"] == funder)
    blank = {"funder": funder, "iso_a2": None, "name_long": "Åland", "totalaid": None, "label": None, "fill": "gray"}
    peru = blank | {"iso_a2": "PE", "name_long": "Peru", "totalaid": Decimal("12345678901234567890.10")}
    assert sorted(own, key=lambda f: f["properties"]["name_long"]) == [
        {"type": "Feature", "properties": peru, "geometry": {"type": "Point", "coordinates": [1, 2]}},
        {"type": "Feature", "properties": blank, "geometry": None},
    ]
