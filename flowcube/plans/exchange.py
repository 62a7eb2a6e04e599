"""CSV exchange queries: the cube export, the country-year attributes, and a build from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcube.plans.build import run_build
from flowcube.plans.frames import cube_frames
from flowcube.sources import cube_store as store
from flowcube.sources import exchange
from flowcube.sources.tables import load_inputs
from flowcube.workspace import run_folder


def export_cube_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cube as CSV into a fresh folder and return the files parsed back as text."""
    path = run_folder(spark, "cube-csv")
    exchange.export_cube_csv(cube_frames(load_inputs(spark, tables_dir)).cube, path)
    return exchange.read_cube_csv(spark, path)


def country_year_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the country-year attributes as CSV, then read them back with declared types."""
    path = run_folder(spark, "country-years-csv")
    exchange.write_country_years_csv(load_inputs(spark, tables_dir).country_years, path)
    return exchange.read_country_years_csv(spark, path)


def build_cube_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the build's inputs as CSV, then build and save the cube from these files alone."""
    folder = run_folder(spark, "exports")
    exchange.write_inputs_csv(load_inputs(spark, tables_dir), f"{folder}/csv")
    return store.read_cube(spark, run_build(spark, exchange.read_inputs_csv(spark, f"{folder}/csv"), f"{folder}/cube"))
