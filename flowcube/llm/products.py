"""Exact search for the largest inner products, by buckets of vectors of similar length.

An inner product is the two lengths times a cosine. Vectors of one bucket have nearly the same length, so
the least score that a query still needs turns into a cosine that a vector of the bucket must reach. If
that is more than 1, the query skips the bucket. If it is high, only vectors near the query in its largest
coordinates can reach it, and sorted coordinates find them. If it is low, the bucket is cut where
its vectors become too short. The products of what is left are worked out exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowcube.llm.store import saved, table

BEST = 10
SCALE = 1024
BUCKET_ROWS = 20_000
SAMPLE_ROWS = 4_096
RATIO = 1.05  # longest to shortest vector of a bucket
STEEP = 0.4  # cosine from which on coordinates prune better than lengths
FOCUS = 4  # coordinates that are looked at
_SLACK = 1e-9


def _cosine_range(own: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of a unit vector's coordinates, if its cosine with the unit vector `own` is `cosine` at least."""
    angle, reach = np.arccos(np.clip(own, -1, 1)), math.acos(min(1.0, max(-1.0, cosine)))
    return np.cos(np.minimum(angle + reach, np.pi)) - _SLACK, np.cos(np.maximum(angle - reach, 0)) + _SLACK


class Bucket:
    """Vectors in order of falling length; equal vectors are one entry with several ids."""

    def __init__(self, vectors: np.ndarray, ids: list[np.ndarray]):
        length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.vectors, self.ids, self.length = vectors[order], [ids[i] for i in order], length[order]
        self.floats = self.vectors.astype(float)
        self.first_id = np.array([i[0] for i in self.ids])
        self.unit = self.vectors / np.maximum(self.length, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, query: np.ndarray, length: float, needed: float) -> np.ndarray | slice:
        """Entries whose product with `query` may reach `needed`."""
        if needed <= 0 or length == 0:
            return slice(None)
        cosine = needed / (length * max(self.length[0], 1e-300)) - _SLACK
        if cosine > 1:
            return slice(0)
        if cosine < STEEP:
            return slice(int(np.searchsorted(-self.length, -(needed / length) * (1 - _SLACK), "right")))
        own = query / length
        focus = np.argsort(-np.abs(own))[:FOCUS]
        low, high = _cosine_range(own[focus], cosine)
        spans = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right")) for f, a, b in zip(focus, low, high, strict=True)]
        best = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
        found = self.order[slice(*spans[best]), focus[best]]
        near = self.unit[np.ix_(found, focus)]
        return found[((near >= low) & (near <= high)).all(axis=1)]

    def search(self, query: np.ndarray, own_id: int, needed: float, k: int) -> Iterator[tuple[int, int]]:
        """Id and score of the k best rows other than `own_id` that reach `needed`; equal scores by id."""
        length = math.sqrt((query.astype(float) ** 2).sum())
        part = self.candidates(query, length, needed)
        # Below 2**53 floating-point sums of products are exact, and much faster.
        small = self.length[0] * length < 2**53
        score = self.floats[part] @ query.astype(float) if small else self.vectors[part] @ query
        first = self.first_id[part]
        kept = np.flatnonzero(score >= needed)
        if len(kept) > k + 1:  # all that may tie with the last place stay until ids decide
            kept = kept[score[kept] >= np.partition(score[kept], -(k + 1))[-(k + 1)]]
        kept = kept[np.lexsort((first[kept], -score[kept]))][: k + 1]
        at = np.arange(len(self.ids))[part][kept]
        rows = sorted((-int(s), int(i)) for s, e in zip(score[kept], at, strict=True) for i in self.ids[e] if i != own_id)
        return ((i, -s) for s, i in rows[:k])


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def _length_class(length: Column) -> Column:
    """Number of the bucket row that a length falls into; longer vectors have higher numbers."""
    return F.floor(F.log(F.greatest(length, F.lit(0.5))) / math.log(RATIO))


def _least_scores(queries: DataFrame, entries: DataFrame, k: int, sample_rows: int) -> DataFrame:
    """Add `needed` to the queries: a score that k other rows reach for certain, from the `sample_rows` longest vectors."""
    longest: dict[int, list] = {}
    for r in entries.orderBy(F.desc("length")).limit(sample_rows).select("vector").collect():
        longest.setdefault(len(r.vector), []).append(r.vector)
    shared = queries.sparkSession.sparkContext.broadcast({width: np.array(rows, np.int64).T for width, rows in longest.items()})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            needed = []
            for query in frame["vector"]:
                sample = shared.value.get(len(query))
                enough = sample is not None and sample.shape[1] > k
                least = float(np.partition(np.asarray(query) @ sample, -(k + 1))[-(k + 1)]) if enough else -math.inf
                needed.append(math.nextafter(least, -math.inf))
            yield frame.assign(needed=needed)

    return queries.mapInPandas(add, "query_id long, vector array<long>, length double, needed double")


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = BEST, scale: int = SCALE, bucket_rows: int = BUCKET_ROWS, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """query_id, rank, vec_id and score of the k other rows with the largest product, for each row of `vectors` (vec_id, embedding) that is a query.

    `is_query` is a condition on vec_id. A component x counts as floor(scale * x), so scores are whole
    numbers; they must fit 64 bits. Equal scores go to the smaller vec_id. The result is exact for all sizes: `sample_rows`
    and `bucket_rows` only change the work. Vectors that are NULL or hold NULL or non-finite numbers,
    and rows without a vec_id, take no part; zero vectors do. Repeated rows count once, and only
    vectors of the same width are compared. Further columns are ignored.

    Equal vectors are one entry with the k + 1 smallest of their ids. A query visits the buckets of lengths that can
    still reach its least score, in blocks of `bucket_rows` queries.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("embedding")).filter("vec_id is not null").filter(_usable(F.col("embedding")))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")).distinct()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = saved(rows.withColumn("length", length), "whole-vectors")
    same = W.partitionBy("vector").orderBy("vec_id")
    entries = rows.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1)
    entries = saved(entries.groupBy("vector", "length").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    asked = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector", "length")
    queries = saved(_least_scores(asked, entries, k, sample_rows), "queries")

    # A few rows: lengths fall into some dozen classes for each power of ten.
    keys = ("width", "class")
    entries = entries.withColumn("width", F.size("vector")).withColumn("class", _length_class(F.col("length")))
    parts = saved(entries.groupBy(*keys).agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("parts")), "buckets")
    top = parts.groupBy("width").agg(F.min("class").alias("lowest"), F.max("class").alias("highest"))
    blocks = max(1, math.ceil(queries.count() / bucket_rows))
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    dealt = lambda c, n: F.pmod(F.xxhash64(c), n).cast("int")
    left = entries.join(parts, [*keys]).select(*keys, dealt("vector", F.col("parts")).alias("part"), each(F.lit(blocks)).alias("block"), "vector", "ids")
    shortest = F.when((F.col("needed") > 0) & (F.col("length") > 0), _length_class(F.col("needed") / F.col("length") * (1 - _SLACK)))
    visits = queries.withColumn("width", F.size("vector")).join(top, "width").withColumn("from", F.greatest("lowest", F.coalesce(shortest, "lowest")))
    visits = visits.filter(F.col("from") <= F.col("highest")).withColumn("class", F.explode(F.sequence("from", "highest")))
    right = visits.join(parts, [*keys]).select(*keys, each(F.col("parts")).alias("part"), dealt("query_id", F.lit(blocks)).alias("block"), "query_id", "vector", "needed")

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(asked):
            bucket = Bucket(np.stack(index["vector"]).astype(np.int64), list(index["ids"]))
            for query, vector, needed in zip(asked["query_id"], asked["vector"], asked["needed"], strict=True):
                found += [(query, i, s) for i, s in bucket.search(np.asarray(vector, np.int64), query, needed, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    group = (*keys, "part", "block")
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The vectors with the largest product with every hundredth vector."""
    return largest_products(table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
