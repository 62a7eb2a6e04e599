"""Centroid clustering of integer vectors by a tournament of bisectors.

Between two centroids lies a plane, and the side on which a vector lies says which one is nearer. For
every pair of centroids the plane's integer normal and threshold are made once a round. A vector then
plays the centroids in turn: the winner so far meets the next one, and the sign of one linear form
decides, so k centroids take k - 1 sums of products and no distance. A zero favours the smaller
number. Only the distance to the last winner is worked out, and everything is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.store import saved, table

CENTROIDS = 16
ROUNDS = 3
SCALE = 64
WIDTH = 64


@dataclass
class Bisectors:
    """For centroids i < j, a vector x is nearer to j if x @ normals[i, j] > thresholds[i, j]."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        squares = (centroids**2).sum(axis=1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest centroid (the smaller one of equals), and the squared distance."""
        winner = np.zeros(len(points), int)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", points, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((points - self.centroids[winner]) ** 2).sum(axis=1)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, which all have the same width, one in each row."""
    return batch.column("point").flatten().to_numpy().reshape(len(batch), -1)


def _integer_points(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """vec_id and point for the vectors that have `width` finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("embedding")).filter((F.size(vector) == width) & finite)
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("point"))


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of the points nearest to each centroid; a centroid without points stays.

    Each task sends one sum for each centroid, so a cluster of any size needs no more than that.
    """
    shared = points.sparkSession.sparkContext.broadcast(Bisectors.between(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            own = _points(batch)
            cluster, _ = shared.value.nearest(own)
            np.add.at(total, cluster, own)
            count += np.bincount(cluster, minlength=len(count))
        at = np.repeat(np.arange(len(centroids)), centroids.shape[1])
        place = np.tile(np.arange(centroids.shape[1]), len(centroids))
        yield pa.RecordBatch.from_pydict({"cluster": at, "place": place, "total": total.ravel(), "n": count[at]})

    parts = points.select("point").mapInArrow(sums, "cluster long, place long, total long, n long")
    out = centroids.copy()
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
        out[r.cluster, r.place] = r.total // r.n
    return out


def cluster_vectors(
    vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE, width: int = WIDTH, seed: int = 1
) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid and centroid_sha256 for each vector (vec_id, embedding).

    A component x counts as floor(scale * x). The centroids 0, 1, ... start as the vectors whose
    `seed:vec_id` has the smallest SHA-256 digests. In each round every vector goes to its
    nearest centroid, and the centroids move to the mean of their vectors, rounded down. `distance` is squared;
    the inertias are its sums over the cluster and over all vectors.

    Vectors that are NULL, of another width than `width`, or that hold NULL or non-finite numbers are left
    out. Repeated rows count each; rows without a vec_id are clustered, but start no centroid. With fewer
    vectors than centroids there are fewer centroids. Further columns are ignored.
    """
    points = saved(_integer_points(vectors, scale, width), "points")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.filter("vec_id is not null").orderBy(digest, "point").limit(centroids).collect()
    at = np.array([r.point for r in first], np.int64).reshape(-1, width)
    if not len(at):
        at = np.zeros((1, width), np.int64)
    for _ in range(rounds):
        at = _moved(points, at)
    shared = points.sparkSession.sparkContext.broadcast(Bisectors.between(at))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = shared.value.nearest(_points(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    assigned = saved(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    told = [(i, c.tolist(), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(at)]
    known = points.sparkSession.createDataFrame(told, "cluster int, centroid array<long>, centroid_sha256 string")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sums = points.sparkSession.createDataFrame([(c, i, sum(inertia.values())) for c, i in inertia.items()], "cluster int, cluster_inertia long, inertia long")
    # One row for each centroid.
    return assigned.join(F.broadcast(known.join(sums, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256"
    )


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every vector, with its centroid and how tight it is."""
    return cluster_vectors(table(spark, tables, "embeddings"))
