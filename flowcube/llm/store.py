"""Reading the corpus tables and cutting lineage through saved ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.workspace import run_folder


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once into a fresh shared folder and continue from the files.

    Later stages then survive lost executors without repeating the work, and Spark knows
    the table's real size when it plans joins.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def named(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")
