"""CSV exchange files for downstream tools.

Writing: a header line per part file, UTF-8, NULL as an empty unquoted field, an
empty string as an empty quoted field (""), fields with a delimiter, quote or line
break quoted with quotes doubled, leading and trailing spaces kept, and decimals in
plain notation (no exponent, no thousands separator).

Reading gives the same distinction back: an empty unquoted field is NULL and ""
is an empty string, and text such as NA is kept as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube import schemas
from flowcube.functions.timing import cast_year
from flowcube.sources.tables import Inputs, MissingColumnsError

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A file whose fields may hold line breaks is read by one task, so files must not grow with the table.
    "maxRecordsPerFile": "250000",
}

# Marker that an empty quoted field is read as, before it is turned into "".
_EMPTY_MARK = "\u0000empty\u0000"

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, folders_by: Sequence[str] = ()) -> None:
    """Replace `path` with a folder of CSV part files, each with its own header line.

    Columns in `folders_by` are left out of the files; each of their values gets a folder instead.
    """
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(*folders_by).csv(path)


def _header(spark: SparkSession, path: str | list[str]) -> list[str]:
    return spark.read.options(**_READ_OPTIONS).csv(path if isinstance(path, str) else path[0]).columns


def read_csv_text(spark: SparkSession, path: str | list[str], required: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV folder, or several, with every column as text, failing clearly on missing columns."""
    names = _header(spark, path)
    if required is not None:
        missing = [c for c in required if c not in names]
        if missing:
            raise MissingColumnsError(
                f"{path}: CSV header lacks required column(s) {', '.join(missing)}; found {', '.join(names)}"
            )
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)
    return raw.select(
        *[F.when(F.col(f"`{n}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{n}`")).alias(n) for n in names]
    )


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV folder by header names and cast each declared column to its type.

    `required` defaults to every declared column; others may be missing and are NULL then.
    Text that does not fit its type becomes NULL, and years may be written as decimals.
    """
    text = read_csv_text(spark, path, [f.name for f in schema.fields] if required is None else required)

    def typed(f: T.StructField) -> F.Column:
        if f.name not in text.columns:
            return F.lit(None).cast(f.dataType)
        c = F.col(f"`{f.name}`")
        if f.dataType == T.StringType():
            return c
        return cast_year(c) if f.name == "year" else c.try_cast(f.dataType)

    return text.select(*[typed(f).alias(f.name) for f in schema.fields])


def write_inputs_csv(inputs: Inputs, folder: str) -> None:
    """Export the four inputs of the cube build as CSV, with years as decimals, as spreadsheets write them."""
    for name, table in vars(inputs).items():
        text = [F.col(c).cast("double" if c == "year" else kind).cast("string").alias(c) for c, kind in table.dtypes]
        write_csv(table.select(*text), f"{folder}/{name}")


def read_inputs_csv(spark: SparkSession, folder: str) -> Inputs:
    """The inputs of the cube build from CSV exports: `transactions`, `aliases`, `country_years` and `map_shapes`."""
    return Inputs(
        transactions=read_csv_typed(spark, f"{folder}/transactions", schemas.TRANSACTIONS, schemas.TRANSACTIONS_REQUIRED),
        aliases=read_csv_typed(spark, f"{folder}/aliases", schemas.ALIASES),
        country_years=read_csv_typed(spark, f"{folder}/country_years", schemas.COUNTRY_YEARS),
        map_shapes=read_csv_typed(spark, f"{folder}/map_shapes", schemas.MAP_SHAPES),
    )


def export_cube_csv(cube: DataFrame, path: str, folders_by: Sequence[str] = ()) -> None:
    """Save the cube (unsorted) as CSV with the eleven cube columns."""
    write_csv(cube.select(*schemas.CUBE_COLUMNS, *folders_by), path, folders_by)


def read_cube_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A cube CSV export parsed back with every field as text."""
    return read_csv_text(spark, path, schemas.CUBE_COLUMNS).select(*schemas.CUBE_COLUMNS)


def write_country_years_csv(country_years: DataFrame, path: str) -> None:
    """Save the country-year attributes as CSV."""
    write_csv(country_years.select(*[f.name for f in schemas.COUNTRY_YEARS.fields]), path)


def read_country_years_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read country-year attributes from a UTF-8 CSV export with declared types.

    Columns are matched by header name; extra columns are ignored. An empty ISO code
    stays an empty string, and text such as NA stays text.
    """
    return read_csv_typed(spark, path, schemas.COUNTRY_YEARS)
