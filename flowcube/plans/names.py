"""Queries on name standardisation: resolution, gaps, chains and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.operators import graph
from flowcube.operators import names as name_ops
from flowcube.sources.tables import load_inputs


def standardize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw recipient and donor spelling with the standard names it resolves to."""
    i = load_inputs(spark, tables_dir)
    counted = name_ops.raw_names(i.transactions).select("role", "raw_name", "rows")
    return (
        name_ops.resolve_names(counted, i.aliases)
        .select("role", "raw_name", "standard_name", "rows")
        .distinct()
    )


def unmatched_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings without an alias row, with the rows and money they carry."""
    i = load_inputs(spark, tables_dir)
    return name_ops.unmatched(name_ops.raw_names(i.transactions), i.aliases).select(
        "role", "raw_name", "rows", "commit"
    )


def alias_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings whose standard name is aliased onward, with their final names or a cycle flag."""
    return graph.resolve_chains(load_inputs(spark, tables_dir).aliases)


def suggest_name_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed alias rows for raw spellings without one, with how they were matched."""
    i = load_inputs(spark, tables_dir)
    return name_ops.suggest_aliases(name_ops.raw_names(i.transactions), i.aliases)
