"""Dashboard queries: start-up lists, the default trend and map, and logged requests.

All of them read the saved cube of the given tables (see `flowcube.plans.serving`), and of that the smallest
summary that can answer them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.functions.geojson import geometry_json, vertices
from flowcube.operators import maps as map_ops
from flowcube.operators import selections as sel
from flowcube.operators.choices import ordered_choices
from flowcube.plans.serving import open_cube
from flowcube.schemas import CHOICES, MONEY
from flowcube.sources import cube_store as store
from flowcube.sources import geojson
from flowcube.sources.cube_store import SavedCube
from flowcube.sources.tables import MAP_SHAPES_TABLE, load_inputs, load_requests, read_map_shapes, table_path
from flowcube.workspace import run_folder


def _saved(spark: SparkSession, tables_dir: str) -> tuple[SavedCube, DataFrame]:
    return open_cube(spark, tables_dir), load_inputs(spark, tables_dir).map_shapes


def default_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commitments per year from all donors to all recipients: year, totalaid, amtlbl."""
    return sel.yearly_trend(open_cube(spark, tables_dir))


def default_country_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every map shape with its total from all donors, money label and colour class."""
    cube, shapes = _saved(spark, tables_dir)
    return sel.country_map(cube, shapes, sel.Selection())


def unpooled_country_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default map with no money on shapes without a code, beside each shape's default class."""
    mapped = default_country_map(spark, tables_dir)
    columns = ("iso_a2", "name_long", "totalaid", "amtlbl", "bin", "color", "default_bin")
    return map_ops.without_pooled_money(mapped).select(*columns)


def default_map_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six quantile breaks of the default map: pos, p, brk."""
    cube, shapes = _saved(spark, tables_dir)
    return map_ops.breaks_long(sel.country_map_breaks(cube, shapes, sel.Selection()))


def default_map_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five legend rows of the default map: bin, lo, hi, label, color."""
    cube, shapes = _saved(spark, tables_dir)
    return map_ops.map_legend(sel.country_map_breaks(cube, shapes, sel.Selection()))


def occupied_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour classes in use on the default map, lowest first."""
    cube, shapes = _saved(spark, tables_dir)
    return map_ops.occupied_classes(sel.country_map(cube, shapes, sel.Selection())).orderBy("bin")


def year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year of the cube: min_year, max_year."""
    years = open_cube(spark, tables_dir).years
    return spark.createDataFrame([(min(years, default=None), max(years, default=None))], "min_year int, max_year int")


def choices(cube: SavedCube) -> DataFrame:
    """The values that a saved cube offers in the five selection lists: facet, value, position."""
    offered = store.read_years(cube.spark, cube.folder, store.CHOICES, cube.state[store.CHOICES], CHOICES)
    return ordered_choices(offered, cube.table(store.DONOR_ORDER))


def filter_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard start-up: the values offered in the five selection lists, in order."""
    return choices(open_cube(spark, tables_dir))


def request_yearly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly trend of every logged request: request_id, year, totalaid, amtlbl."""
    return sel.request_trends(open_cube(spark, tables_dir), load_requests(spark, tables_dir))


def request_country_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map of every logged request, one row per request and shape."""
    cube, shapes = _saved(spark, tables_dir)
    return sel.request_maps(cube, shapes, load_requests(spark, tables_dir))


def cube_for_selection_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map of every logged request continent by continent, each coloured from its own shapes alone."""
    shapes = read_map_shapes(spark, table_path(tables_dir, MAP_SHAPES_TABLE), keep_geometry=True)
    return sel.request_region_maps(open_cube(spark, tables_dir), shapes, load_requests(spark, tables_dir))


def request_map_legends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map legend of every logged request with data."""
    cube, shapes = _saved(spark, tables_dir)
    return sel.request_legends(cube, shapes, load_requests(spark, tables_dir))


def unknown_choices(requests: DataFrame, offered: DataFrame) -> DataFrame:
    """Selected values the dashboard does not offer: request_id, facet, value.

    A NULL funder is always reported; list values are compared exactly against the
    facet's offered values, `All` being offered for the flow and sector lists.
    """
    reqs = sel.unique_requests(requests)
    picked = reqs.select(
        "request_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit("funder").alias("facet"), F.col("funder").alias("value"))),
                F.transform("recipients", lambda v: F.struct(F.lit("recipient").alias("facet"), v.alias("value"))),
                F.transform("flows", lambda v: F.struct(F.lit("flow").alias("facet"), v.alias("value"))),
                F.transform("top_sectors", lambda v: F.struct(F.lit("topsec").alias("facet"), v.alias("value"))),
                F.transform("sectors", lambda v: F.struct(F.lit("sectorname").alias("facet"), v.alias("value"))),
            )
        ).alias("p"),
    ).select("request_id", "p.facet", "p.value").distinct()
    known = offered.filter(~((F.col("facet") == "funder") & F.col("value").isNull())).select(
        F.col("facet").alias("__f"), F.col("value").alias("__v")
    )
    cond = (picked["facet"] == known["__f"]) & picked["value"].eqNullSafe(known["__v"])
    return picked.join(known, cond, "left_anti")


def request_unknown_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of logged requests that the dashboard does not offer."""
    return unknown_choices(load_requests(spark, tables_dir), choices(open_cube(spark, tables_dir)))


def distinct_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged requests collapsed to distinct selections, with how often each was asked.

    Lists compare as sets (order and repeats ignored) and are returned sorted.
    """
    reqs = sel.normalized_requests(load_requests(spark, tables_dir))
    return reqs.groupBy(*sel.TREND_KEY).agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")
    )


def all_funder_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default map precomputed for every funder (single donor or group)."""
    cube, shapes = _saved(spark, tables_dir)
    return _funder_maps(cube.rows(), shapes)


def _funder_maps(cube: DataFrame, shapes: DataFrame) -> DataFrame:
    rows = cube.filter((F.col("recipientagg") == 0) & F.col("donor_display_short").isNotNull()).withColumnRenamed(
        "donor_display_short", "funder"
    )
    totals = map_ops.code_totals(rows, ["funder"])
    funders = cube.filter(F.col("donor_display_short").isNotNull()).select(
        F.col("donor_display_short").alias("funder")
    )
    return map_ops.shape_maps(totals, funders, shapes, ["funder"])


def all_funder_legends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default map legend precomputed for every funder with data."""
    cube, shapes = _saved(spark, tables_dir)
    maps = _funder_maps(cube.rows(), shapes)
    return map_ops.map_legend(map_ops.map_breaks(maps, ["funder"]), ["funder"])


_MAP_PROPERTIES = (
    T.StructType().add("funder", "string").add("iso_a2", "string").add("name_long", "string").add("totalaid", MONEY).add("label", "string").add("fill", "string")
)


def write_funder_maps(maps: DataFrame, shapes: DataFrame, folder: str) -> None:
    """Write the map of each funder as a GeoJSON file; `shapes` holds the geometry of each name_long as well-known text."""
    outlines = shapes.select(F.col("name_long").alias("shape"), geometry_json("geometry_wkt").alias("geometry")).dropDuplicates(["shape"])
    drawn = maps.withColumnsRenamed({"amtlbl": "label", "color": "fill"}).join(outlines, F.col("name_long") == F.col("shape"), "left")
    geojson.write_maps(drawn.select(*_MAP_PROPERTIES.names, "geometry"), "funder", folder)


def export_funder_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every funder's map as a GeoJSON file for any web map, and the features read back from the files."""
    folder = run_folder(spark, "funder-maps")
    shapes = read_map_shapes(spark, table_path(tables_dir, MAP_SHAPES_TABLE), keep_geometry=True)
    write_funder_maps(all_funder_maps(spark, tables_dir), shapes, folder)
    found = geojson.read_maps(spark, folder, _MAP_PROPERTIES)
    return found.withColumn("points", vertices("coordinates")).drop("coordinates")
