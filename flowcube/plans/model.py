"""Query: the top-sector band of transactions reported without a sector code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcube import schemas
from flowcube.operators import sector_model
from flowcube.sources.tables import read_transactions, table_path
from flowcube.workspace import run_folder


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transactions(
        spark, table_path(tables_dir, "aid_transactions"), tuple(f.name for f in schemas.TRANSACTIONS.fields)
    )


def sector_model_accuracy(spark: SparkSession, tables_dir: str) -> float:
    """Held-out accuracy of the band model trained on the other labelled versions."""
    docs = sector_model.versions(_transactions(spark, tables_dir))
    return sector_model.accuracy(sector_model.fit(docs), docs)


def run_sector_model(spark: SparkSession, transactions: DataFrame, folder: str) -> None:
    """Train, then save `folder`/predictions (versions without a sector code) and `folder`/accuracy (one row)."""
    docs = sector_model.versions(transactions).cache()
    model = sector_model.fit(docs)
    sector_model.predict_missing(model, docs).write.parquet(f"{folder}/predictions")
    accuracy = sector_model.accuracy(model, docs)
    spark.createDataFrame([(accuracy,)], "held_out_accuracy double").coalesce(1).write.parquet(f"{folder}/accuracy")
    docs.unpersist()


def infer_missing_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted band of each (record_id, reported_at) without a sector code.

    The model never sees the held-out versions; its accuracy on them is saved beside the predictions.
    """
    folder = run_folder(spark, "sector-model")
    run_sector_model(spark, _transactions(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/predictions")
