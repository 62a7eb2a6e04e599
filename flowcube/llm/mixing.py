"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words. Within a source every document expects target / size
copies; a running sum of these, with one random offset, emits a document once for each whole
number that it passes. Documents are taken in order of size, which keeps the sampled words
within about one document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowcube.llm.store import saved, table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's target to `sizes` (source, source_size), one row for each source.

    Sources by name, NULL last, take the weights in turn and share all words by them. A target
    stops at `max_repeats` times its source's size, and what is over goes to the others by
    weight. The sources are ordered by how soon they fill up: the full ones are the first k, for
    the smallest k at which the rest of the words fits the rest of the sources.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.lit(max_repeats) * F.col("source_size"))
    soonest = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, on = soonest.rowsBetween(W.unboundedPreceding, -1), soonest.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(on))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    rows = rows.withColumn("level", fits)
    first_fit = F.first("level", ignorenulls=True).over(soonest.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    target = F.least(F.col("most").cast("double"), F.coalesce(first_fit * F.col("weight"), F.col("most").cast("double")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """doc_id, source, size, source_size, target and copies (0 to `max_repeats`) for each row of `docs` (doc_id, text, source).

    NULL, empty and blank texts have size 0; a source that has no others has target 0. NULL is a
    source of its own, and repeated rows count each. The same rows and seed give the same mix.

    Ranks within a source come from sorted partitions: rows are numbered within their partition,
    and the sizes of the partitions before it are added, so no source needs to fit one task.
    """
    order = ("source", "size", "tie", "doc_id")
    sized = docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("tie"))
    numbered = sized.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "doc_id", "source", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
    )
    ranked = saved(numbered, "mix-ranks")
    parts = ranked.groupBy("source", "part").agg(F.min("place").alias("start"), F.count("*").alias("n"), F.sum("size").alias("words"))
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    plan = saved(
        parts.alias("p")
        .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select(F.col("p.source").alias("owner"), F.col("part").alias("in_part"), "start", "earlier", "source_size", "target"),
        "mix-plan",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(4096)) + 0.5) / 4096
    rank = F.col("place") - F.col("start") + F.col("earlier") + 1
    passed = F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset)
    return (
        ranked.join(plan, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("owner")))
        .select("doc_id", "source", "size", "source_size", "target", passed.alias("copies"))
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: each row of `docs`, with all its columns, as often as it is taken; `copy` counts from 1.

    A column `copy` of an earlier mix is replaced. Rows that share a doc_id, NULL
    included, are taken as often as the one taken most.
    """
    rows = docs.select(F.struct("*").alias("row"))
    taken = mix_sources(docs, weights, max_repeats, seed).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    repeated = rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return repeated.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "copy"), "copy")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What the mix takes of every document."""
    mixed = mix_sources(table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
