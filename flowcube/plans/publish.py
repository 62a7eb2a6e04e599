"""Publishing the dashboard: its start-up views, made from a saved cube without going back to the transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import schemas
from flowcube.operators import maps as map_ops
from flowcube.operators import selections as sel
from flowcube.plans.build import run_build
from flowcube.plans.dashboard import choices
from flowcube.sources import cube_store as store
from flowcube.sources.tables import load_inputs
from flowcube.workspace import run_folder


def _view(rows: DataFrame, view: Column, item: Column, **given: str) -> DataFrame:
    """Rows of one view in the common layout; columns that it does not give are NULL."""
    kinds = {"position": "int", "totalaid": schemas.MONEY, "label": "string", "color": "string"}
    rest = [(F.col(given[c]) if c in given else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
    return rows.select(view.alias("view"), item.cast("string").alias("item"), *rest)


def start_views(cube: store.SavedCube, shapes: DataFrame) -> DataFrame:
    """What the dashboard shows at start-up, one row per view and item: the default trend, map
    and legend, the values of the five selection lists, and the first and last year.
    """
    mapped = sel.country_map(cube, shapes)
    years = [("min_year", min(cube.years, default=None)), ("max_year", max(cube.years, default=None))]
    bounds = cube.spark.createDataFrame(years, "item string, year int")
    parts = [
        _view(sel.yearly_trend(cube), F.lit("trend"), F.col("year"), totalaid="totalaid", label="amtlbl"),
        _view(mapped, F.lit("map"), F.col("name_long"), totalaid="totalaid", label="amtlbl", color="color"),
        _view(map_ops.map_legend(map_ops.map_breaks(mapped)), F.lit("legend"), F.col("bin"), position="bin", label="label", color="color"),
        _view(choices(cube), F.col("facet"), F.col("value"), position="position"),
        _view(bounds, F.lit("years"), F.col("item"), label="year"),
    ]
    return reduce(DataFrame.union, parts)


def publish_views(spark: SparkSession, folder: str, shapes: DataFrame) -> DataFrame:
    """Make the start-up views of the cube saved in `folder`, save them beside it, and return them."""

    def with_views(state: store.Manifest) -> store.Manifest:
        views = start_views(store.SavedCube(spark, folder, state), shapes)
        return state | {store.VIEWS: store.save_table(views, folder, store.VIEWS)}

    store.switch(spark, folder, with_views)
    return store.read_table(spark, folder, store.VIEWS)


def publish_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the cube once, then publish the dashboard's start-up views from it."""
    inputs = load_inputs(spark, tables_dir)
    folder = run_build(spark, inputs, run_folder(spark, "dashboard"))
    return publish_views(spark, folder, inputs.map_shapes)
