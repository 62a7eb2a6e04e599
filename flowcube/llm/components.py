"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcube.llm.store import saved


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that it reaches, for every node of `links` (a, b).

    Alternates two steps until nothing changes: every node points its larger neighbours to its
    smallest one, then its smaller neighbours. Stars remain, and no step gathers a node's
    neighbours. Links of a node to itself are ignored.
    """
    edges = saved(_pairs(links.filter("a <> b"), F.greatest("a", "b"), F.least("a", "b")), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = _pairs(both.filter("b > a").join(low, "a"), F.col("b"), F.col("low"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").filter("b <> low").select("b", "low")
        edges = saved(_pairs(smaller.union(low), F.col("b"), F.col("low")), "links")


def _pairs(rows: DataFrame, a: F.Column, b: F.Column) -> DataFrame:
    return rows.select(a.alias("a"), b.alias("b")).distinct()
