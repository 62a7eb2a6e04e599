"""Declared-schema readers of the input tables.

Every reader keeps the declared columns in declared order, casts them to the
declared types, fills optional missing columns with NULL, ignores extra columns and
fails with a clear message when a required column is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube import schemas
from flowcube.functions.timing import cast_year


class MissingColumnsError(ValueError):
    """A table lacks columns that the job needs."""


TRANSACTIONS_TABLE = "aid_transactions"
ALIASES_TABLE = "name_aliases"
COUNTRY_YEARS_TABLE = "country_years"
MAP_SHAPES_TABLE = "map_shapes"
VIEW_REQUESTS_TABLE = "view_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table `name` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(
    df: DataFrame,
    schema: T.StructType,
    required: tuple[str, ...] | None = None,
    source: str = "table",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Project `df` onto `schema`: cast by name, NULL-fill optional columns, drop extras.

    A year may also come as text such as 2001.0; text that is no number becomes NULL.

    `required` defaults to every schema column. Columns named in `keep` are carried
    after the schema columns when present (for pass-through payloads).
    """
    required = tuple(f.name for f in schema.fields) if required is None else required
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(
            f"{source}: missing required column(s) {', '.join(missing)}; "
            f"found {', '.join(df.columns) or 'no columns'}"
        )
    as_text = {name for name, kind in df.dtypes if kind == "string"}

    def column(f: T.StructField) -> F.Column:
        if f.name not in present:
            return F.lit(None).cast(f.dataType)
        if f.name == "year" and f.name in as_text:
            return cast_year("year")
        return F.col(f"`{f.name}`").cast(f.dataType)

    cols = [column(f).alias(f.name) for f in schema.fields]
    cols += [F.col(f"`{c}`") for c in keep if c in present]
    return df.select(cols)


def read_transactions(
    spark: SparkSession, path: str, required: tuple[str, ...] = schemas.TRANSACTIONS_REQUIRED
) -> DataFrame:
    """Reported aid transactions, one row per delivered record version."""
    return conform(spark.read.parquet(path), schemas.TRANSACTIONS, required, path)


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """The alias sheet: a raw spelling and its standard display name."""
    return conform(spark.read.parquet(path), schemas.ALIASES, None, path)


def read_country_years(spark: SparkSession, path: str) -> DataFrame:
    """Year-dependent country attributes keyed by standard name and year."""
    return conform(spark.read.parquet(path), schemas.COUNTRY_YEARS, None, path)


def read_map_shapes(spark: SparkSession, path: str, keep_geometry: bool = False) -> DataFrame:
    """Map shapes: two-letter code and shape name, geometry only passed through on request."""
    keep = schemas.MAP_SHAPES_OPTIONAL if keep_geometry else ()
    return conform(spark.read.parquet(path), schemas.MAP_SHAPES, None, path, keep)


def read_view_requests(spark: SparkSession, path: str) -> DataFrame:
    """Logged dashboard selections."""
    return conform(spark.read.parquet(path), schemas.VIEW_REQUESTS, None, path)


@dataclass(frozen=True)
class Inputs:
    """The four inputs of the cube build."""

    transactions: DataFrame
    aliases: DataFrame
    country_years: DataFrame
    map_shapes: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """Read the cube build inputs from a folder of Parquet tables."""
    return Inputs(
        transactions=read_transactions(spark, table_path(tables_dir, TRANSACTIONS_TABLE)),
        aliases=read_aliases(spark, table_path(tables_dir, ALIASES_TABLE)),
        country_years=read_country_years(spark, table_path(tables_dir, COUNTRY_YEARS_TABLE)),
        map_shapes=read_map_shapes(spark, table_path(tables_dir, MAP_SHAPES_TABLE)),
    )


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the logged dashboard selections from a folder of Parquet tables."""
    return read_view_requests(spark, table_path(tables_dir, VIEW_REQUESTS_TABLE))
