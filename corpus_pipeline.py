"""Turn a documents table into a training corpus: filter, de-duplicate, decontaminate and mix.

Each stage takes (spark, docs, tables folder) and returns a DataFrame. It works on all that the
stage before it has left, from the Parquet files written in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.decontaminate import drop_contaminated
from flowcube.llm.mixing import take_mix
from flowcube.llm.neardup import drop_near_duplicates
from flowcube.llm.quality import keep_good
from flowcube.llm.repeats import remove_repeats
from flowcube.llm.store import saved, table


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts. A third of them, by a checksum of the id, never teaches it."""
    labels = table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    return keep_good(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles that overlap by 80%."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that stand elsewhere too."""
    cut = remove_repeats(docs)
    new = {"text": F.col("cut.text"), "n_chars": F.length("cut.text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cut.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The corpus: documents of each source repeated or left out to meet the source's target."""
    return take_mix(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order, from the documents table to the corpus."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
