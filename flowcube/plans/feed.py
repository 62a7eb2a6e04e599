"""Queries on the transaction feed itself: versions, re-deliveries, lags and vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import schemas
from flowcube.operators import feed as feed_ops
from flowcube.sources import record_store
from flowcube.sources.tables import load_inputs, read_transactions, table_path
from flowcube.workspace import run_folder

_ALL_COLUMNS = tuple(f.name for f in schemas.TRANSACTIONS.fields)


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(tables_dir, "aid_transactions"), _ALL_COLUMNS)


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once, as exact copies or as revisions."""
    return feed_ops.redelivered(_transactions(spark, tables_dir))


def reporting_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and commitments by aid year and years of reporting delay."""
    return feed_ops.lag_profile(_transactions(spark, tables_dir))


def vintage_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aid year's total commitments as seen at the end of each reporting year."""
    return feed_ops.vintages(_transactions(spark, tables_dir))


def approx_commitment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate size distribution of positive single commitments per type of funding."""
    return feed_ops.commitment_quantiles(_transactions(spark, tables_dir))


def upsert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every record after merging all deliveries."""
    folder = run_folder(spark, "transactions-state")
    record_store.merge_deliveries(_transactions(spark, tables_dir), folder)
    return record_store.current_records(spark, folder)


def estimate_final_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each aid year's commitments will reach once late reports and revisions are in."""
    return feed_ops.final_totals(vintage_trends(spark, tables_dir))


def largest_commitments_by_recipient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest single commitments to every country, with donor and project title."""
    aliases = load_inputs(spark, tables_dir).aliases
    return feed_ops.largest_commitments(_transactions(spark, tables_dir), aliases)


def agency_totals_by_donor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly commitments and disbursements of each reporting agency under its donor."""
    return feed_ops.agency_totals(_transactions(spark, tables_dir), load_inputs(spark, tables_dir).aliases)


def save_word_index(transactions: DataFrame, folder: str) -> None:
    """Save which records hold each word, sorted by word in each file, so that looking a word up skips most of the data."""
    feed_ops.project_words(transactions).hint("rebalance", "word").sortWithinPartitions("word", "year").write.parquet(folder)


def projects_with(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """The records that hold a word, from a saved index: record_id, year, commit."""
    return spark.read.parquet(folder).filter(F.col("word") == word.lower()).select("record_id", "year", "commit")


def project_word_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly commitments by word in project titles and descriptions, from a saved index of the words."""
    folder = run_folder(spark, "project-words")
    save_word_index(_transactions(spark, tables_dir), folder)
    return feed_ops.word_trends(spark.read.parquet(folder))
