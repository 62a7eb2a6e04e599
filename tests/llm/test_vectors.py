"""Vector clustering and exact product search against brute force, on random numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcube.llm import clusters, products

VECTORS = "vec_id long, embedding array<float>, ids string, vector int, cluster int"
ODD = [None, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def table(spark, vectors, more=()):
    """Vectors with further columns, whose names the operators use inside themselves."""
    rows = [(i, [float(x) for x in v], "i", 1, 2) for i, v in enumerate(vectors)]
    rows += [(10_000 + 20 * i, v, "i", 1, 2) for i, v in enumerate([*ODD, *more])]
    return spark.createDataFrame([*rows, (None, [1.0] * 8, "i", 1, 2)], VECTORS)


def vectors(kind):
    rng = np.random.default_rng(3)
    if kind == "few values":  # many ties and equal vectors
        return rng.integers(0, 2, size=(900, 8)).astype(np.float32)
    spread = np.exp(rng.normal(size=(900, 1))) if kind == "all lengths" else 1
    centres = rng.normal(size=(12, 8))
    return ((centres[rng.integers(0, 12, 900)] + 0.1 * rng.normal(size=(900, 8))) * spread).astype(np.float32)


@pytest.mark.parametrize("kind", ["few values", "all lengths", "close together"])
@pytest.mark.parametrize("sample_rows", [5, 200])
def test_largest_products_match_brute_force(spark, kind, sample_rows):
    data = vectors(kind)
    data[40:80] = data[20]
    data[100:103] = 0
    whole = np.floor(data.astype(float) * 1024).astype(np.int64)
    exact = whole @ whole.T
    df = table(spark, data, more=[[1.0, 2.0]])
    df = df.union(df.limit(30))
    got = products.largest_products(df, F.col("vec_id") % 20 == 0, bucket_rows=150, sample_rows=sample_rows).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {*range(0, 900, 20)}
    for q, own in found.items():
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-exact[q, i], i))[:10]
        assert own == [(i, exact[q, i]) for i in best]
    assert products.largest_products(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [600, 5])
def test_clusters_match_brute_force(spark, n):
    data = vectors("close together")[:n]
    data[3:5] = data[2]
    got = {r.vec_id: r for r in clusters.cluster_vectors(table(spark, data, more=[[1.0]]), centroids=7, width=8).collect()}
    points = {i: [math.floor(float(x) * 64) for x in v] for i, v in enumerate(data)}
    points[None] = [64] * 8
    assert set(got) == set(points)
    first = sorted((i for i in points if i is not None), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:7]
    centroids = [points[i] for i in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(3):
        own = [[p for p in points.values() if nearest(p)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(own, centroids)]
    final = {i: nearest(p) for i, p in points.items()}
    for i, r in got.items():
        distance, cluster = final[i]
        assert (r.cluster, r.distance, r.centroid) == (cluster, distance, centroids[cluster])
        assert r.cluster_inertia == sum(d for d, c in final.values() if c == cluster) and r.inertia == sum(d for d, _ in final.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
    assert clusters.cluster_vectors(table(spark, data).limit(0)).count() == 0
