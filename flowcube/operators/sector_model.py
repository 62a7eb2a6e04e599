"""Predicting the top-sector band of transactions reported without a sector code.

A multinomial naive Bayes model on TF-IDF weighted, hashed words of the whole title
and description (letters only, stop words removed: counts, phase numbers and
reference codes carry no sector information). Training, scoring and evaluation are
Spark ML stages, so they run distributed over the full texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcube.functions import sector_band

def _document() -> Column:
    """All text of a transaction: its title and its description."""
    return F.concat_ws(" ", F.coalesce(F.col("project_title"), F.lit("")), F.coalesce(F.col("short_description"), F.lit("")))


def versions(transactions: DataFrame) -> DataFrame:
    """One row per (record_id, reported_at) with its text and, when coded, its band."""
    return transactions.dropDuplicates(["record_id", "reported_at"]).select(
        "record_id",
        "reported_at",
        _document().alias("document"),
        sector_band("sector_code").alias("topsec"),
    )


def held_out(record_id: Column, every: int = 10) -> Column:
    """Rows kept out of training to measure accuracy: record ids divisible by `every`."""
    return (record_id % every) == 0


@dataclass(frozen=True)
class SectorModel:
    """A fitted band model; `predict` adds `predicted_topsec`."""

    model: PipelineModel

    def predict(self, docs: DataFrame) -> DataFrame:
        return self.model.transform(docs).withColumnRenamed("__predicted", "predicted_topsec")


def fit(docs: DataFrame, num_features: int = 1 << 16, smoothing: float = 0.5) -> SectorModel:
    """Train on labelled, non-held-out versions."""
    train = docs.filter(F.col("topsec").isNotNull() & ~held_out(F.col("record_id")))
    indexer = StringIndexer(inputCol="topsec", outputCol="__label", handleInvalid="skip").fit(train)
    features = [
        RegexTokenizer(inputCol="document", outputCol="__tokens", pattern="[^a-zA-Z]+", toLowercase=True, minTokenLength=3),
        StopWordsRemover(inputCol="__tokens", outputCol="__words"),
        HashingTF(inputCol="__words", outputCol="__tf", numFeatures=num_features),
        IDF(inputCol="__tf", outputCol="__features"),
    ]
    bayes = NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__index", smoothing=smoothing)
    fitted = Pipeline(stages=[*features, bayes]).fit(indexer.transform(train))
    to_name = IndexToString(inputCol="__index", outputCol="__predicted", labels=list(indexer.labelsArray[0]))
    return SectorModel(PipelineModel(stages=[*fitted.stages, to_name]))


def accuracy(model: SectorModel, docs: DataFrame) -> float:
    """Share of held-out labelled versions whose predicted band equals the true band."""
    test = docs.filter(F.col("topsec").isNotNull() & held_out(F.col("record_id")))
    scored = model.predict(test.withColumnRenamed("topsec", "__truth"))
    row = scored.agg(
        F.avg(F.when(F.col("predicted_topsec") == F.col("__truth"), 1.0).otherwise(0.0)).alias("acc")
    ).first()
    return float(row.acc) if row and row.acc is not None else float("nan")


def predict_missing(model: SectorModel, docs: DataFrame) -> DataFrame:
    """Predicted band of every version reported without a sector code."""
    todo = docs.filter(F.col("topsec").isNull()).drop("topsec")
    return model.predict(todo).select("record_id", "reported_at", "predicted_topsec")
