"""Serving the dashboard from a saved cube.

The cube of a folder of tables is built and saved once, when it is first asked for, and found again by
every later query and session. A table that changes in any way gets a new cube.

Logged requests are answered in bulk from a saved cube, and the answers are saved beside it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import schemas
from flowcube.operators import selections as sel
from flowcube.plans.build import run_build
from flowcube.sources import cube_store as store
from flowcube.sources import files, tables
from flowcube.workspace import checkpoint_root

_TABLES = (tables.TRANSACTIONS_TABLE, tables.ALIASES_TABLE, tables.COUNTRY_YEARS_TABLE, tables.MAP_SHAPES_TABLE)


def fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the names, sizes and times of the files that a cube is built from."""
    found = [(name, [vars(e) for e in files.listing(spark, tables.table_path(tables_dir, name))]) for name in _TABLES]
    return hashlib.sha256(repr((tables_dir, found)).encode()).hexdigest()[:24]


def open_cube(spark: SparkSession, tables_dir: str) -> store.SavedCube:
    """The saved cube of the tables in `tables_dir`, in the session's shared checkpoint folder; built if there is none yet."""
    folder = f"{checkpoint_root(spark)}/cubes/{fingerprint(spark, tables_dir)}"
    if not store.current(spark, folder):
        try:
            run_build(spark, tables.load_inputs(spark, tables_dir), folder)
        except store.StateChangedError:
            pass  # Another session has built the same cube in the meantime.
    return store.SavedCube.open(spark, folder)


ANSWERS = "answers"


def answers(cube: store.SavedCube, shapes: DataFrame, requests: DataFrame) -> DataFrame:
    """The trend, map and legend of every request, one row for each item: request_id, view, item, totalaid, label, color."""

    def view(rows: DataFrame, name: str, item: str, label: str, color: str | None) -> DataFrame:
        total = F.col("totalaid") if "totalaid" in rows.columns else F.lit(None).cast(schemas.MONEY)
        colour = F.col(color) if color else F.lit(None).cast("string")
        named = F.lit(name).alias("view"), F.col(item).cast("string").alias("item")
        return rows.select("request_id", *named, total.alias("totalaid"), F.col(label).alias("label"), colour.alias("color"))

    trend = view(sel.request_trends(cube, requests), "trend", "year", "amtlbl", None)
    drawn = view(sel.request_maps(cube, shapes, requests), "map", "name_long", "amtlbl", "color")
    return trend.union(drawn).union(view(sel.request_legends(cube, shapes, requests), "legend", "bin", "label", "color"))


def answer_requests(spark: SparkSession, folder: str, shapes: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer `requests` from the cube saved in `folder`, save the answers beside it, and return all saved answers.

    Requests that have answers already are left out, so asking again changes nothing. A new build
    or refresh of the cube withdraws the answers.
    """

    def with_answers(state: store.Manifest) -> store.Manifest:
        before = state.get(ANSWERS, {}).get(None)
        new = requests
        if before:
            new = requests.join(_saved_answers(spark, folder, before).select("request_id").distinct(), "request_id", "left_anti")
        if new.isEmpty():
            return state
        saved = store.save_table(answers(store.SavedCube(spark, folder, state), shapes, new), folder, ANSWERS)[None]
        return state | {ANSWERS: {None: f"{before}+{saved}" if before else saved}}

    state = store.switch(spark, folder, with_answers)
    return _saved_answers(spark, folder, state[ANSWERS][None])


def _saved_answers(spark: SparkSession, folder: str, versions: str) -> DataFrame:
    return spark.read.parquet(*(store.part(folder, f"{ANSWERS}/{v}") for v in versions.split("+")))


def answer_requests_from_saved_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, map and legend of every logged request, answered from the saved cube alone."""
    cube, shapes = open_cube(spark, tables_dir), tables.load_inputs(spark, tables_dir).map_shapes
    return answer_requests(spark, cube.folder, shapes, tables.load_requests(spark, tables_dir))
