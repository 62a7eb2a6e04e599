"""Queries exposing single stages of the cube build, for inspection and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import rules, schemas
from flowcube.operators import clean
from flowcube.operators.maps import code_totals
from flowcube.plans.frames import cube_frames
from flowcube.sources.tables import load_inputs, read_transactions, table_path


def scan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table read by its declared schema (extra columns ignored)."""
    return read_transactions(
        spark, table_path(tables_dir, "aid_transactions"), tuple(f.name for f in schemas.TRANSACTIONS.fields)
    )


def aggregate_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both amounts summed by the eight raw flow keys, zero groups included, before names."""
    tx = load_inputs(spark, tables_dir).transactions
    return clean.aggregate_flows(clean.with_cents(tx), drop_zero=False)


def total_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commitments of all donors per map code over all cube years (the default map's totals)."""
    cube = cube_frames(load_inputs(spark, tables_dir)).cube
    rows = cube.filter((F.col("recipientagg") == 0) & (F.col("donor_display_short") == rules.WORLD))
    return code_totals(rows)


def total_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commitments from all donors to all recipients per year (the default trend's totals)."""
    from flowcube.functions import money_sum

    cube = cube_frames(load_inputs(spark, tables_dir)).cube
    rows = cube.filter((F.col("donor_display_short") == rules.WORLD) & (F.col("recipient_display_short") == rules.WORLD))
    return rows.groupBy("year").agg(money_sum("commit").alias("totalaid"))


def rollup_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and World subtotals per single donor, as the cube stores them (quadrant 1, 0)."""
    cube = cube_frames(load_inputs(spark, tables_dir)).cube
    return cube.filter((F.col("recipientagg") == 1) & (F.col("donoragg") == 0))


def rollup_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donor-group subtotals for countries, regions and World, as the cube stores them."""
    cube = cube_frames(load_inputs(spark, tables_dir)).cube
    return cube.filter(F.col("donoragg") == 1)


def scan_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alias sheet as the cube build reads it (an export of the sheet, repeats kept)."""
    from flowcube.sources.tables import read_aliases

    return read_aliases(spark, table_path(tables_dir, "name_aliases"))
