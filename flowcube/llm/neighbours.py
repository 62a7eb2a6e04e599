"""Approximate nearest neighbours by largest inner product, with vantage-point trees.

Vectors are dealt into cells, each around a pivot, and each shard of a cell gets a tree. A node splits its
vectors at the median distance from a vantage point; by the triangle inequality a search may skip the side that
cannot hold anything nearer than what it has. `relax` above 1 skips more readily: faster, and not
quite exact. One more coordinate gives all vectors of a shard the same length, which makes the
largest inner product the smallest distance.

A query first searches the cell that it lies in. What it finds there tells which other cells can hold anything
better, by the same inequality, and only these are searched.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowcube.llm.store import saved, table

NEIGHBOURS = 20
RELAX = 1.15
SHARD_ROWS = 20_000
LEAF = 256
# Every Python worker holds the pivots. Where more cells would be needed, cells have several shards.
MOST_PIVOTS = 4096


@dataclass
class _Node:
    rows: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    near: _Node | None = None
    far: _Node | None = None


def build_tree(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> _Node:
    """Split at the median distance from a random vantage point, down to LEAF rows or to equal distances."""
    if len(rows) <= LEAF:
        return _Node(rows)
    vantage = points[rng.choice(rows)]
    distance = np.linalg.norm(points[rows] - vantage, axis=1)
    radius = float(np.median(distance))
    near = distance <= radius
    if near.all():
        return _Node(rows)
    return _Node(rows, vantage, radius, build_tree(points, rows[near], rng), build_tree(points, rows[~near], rng))


class _Search:
    """The best k rows of a tree for many queries at once; each node is visited with the queries that need it.

    Points and queries have as many coordinates as the vectors, and one more that gives all the same length. Rows
    with equal inner products are taken in the order of `first_id`. Rows with products below `needed` may be left out.
    """

    def __init__(self, points: np.ndarray, queries: np.ndarray, first_id: np.ndarray, needed: np.ndarray, k: int, relax: float):
        self.points, self.queries, self.first_id, self.relax = points, queries, np.append(first_id, 0), relax
        self.needed = needed
        self.squares = (queries**2).sum(axis=1) + (points[0] ** 2).sum()
        self.product = np.full((len(queries), k), -np.inf)
        self.row = np.full((len(queries), k), -1)

    def reach(self, who: np.ndarray) -> np.ndarray:
        """Distance of the last place, with room for rounding, so that rows that tie with it are still met."""
        last = np.maximum(self.product[who, -1], self.needed[who])
        return np.sqrt(np.maximum(self.squares[who] * (1 + 1e-9) - 2 * last, 0))

    def visit(self, node: _Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.vantage is None:
            self._compare(node.rows, who)
            return
        gap = np.linalg.norm(self.queries[who] - node.vantage, axis=1) - node.radius
        inside = gap <= 0
        self.visit(node.near, who[inside])
        self.visit(node.far, who[~inside])
        open_still = np.abs(gap) * self.relax <= self.reach(who)
        self.visit(node.far, who[inside & open_still])
        self.visit(node.near, who[~inside & open_still])

    def _compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        fresh = self.queries[who] @ self.points[rows].T
        # Only queries for which a row reaches the last place, with room for rounding, need sorting.
        last = np.maximum(self.product[who, -1], self.needed[who]) - 1e-9 * self.squares[who]
        reached = fresh.max(axis=1) >= last
        who, fresh = who[reached], fresh[reached]
        product = np.hstack([self.product[who], fresh])
        row = np.hstack([self.row[who], np.broadcast_to(rows, (len(who), len(rows)))])
        best = np.lexsort((self.first_id[row], -product), axis=1)[:, : self.product.shape[1]]
        self.product[who] = np.take_along_axis(product, best, axis=1)
        self.row[who] = np.take_along_axis(row, best, axis=1)


def search_shard(
    vectors: np.ndarray, queries: np.ndarray, first_id: np.ndarray, needed: np.ndarray, k: int, relax: float
) -> tuple[np.ndarray, np.ndarray]:
    """Rows (-1: none) and inner products of the k best vectors for each query; equal products by `first_id`.

    Vectors whose product is below the `needed` one of a query may be missing.
    """
    squared = (vectors**2).sum(axis=1)
    longest = squared.max()
    points = np.column_stack([vectors, np.sqrt(np.maximum(longest - squared, 0))])
    # A power of two doesn't round, so equal products stay equal.
    scale = 2.0 ** np.round(np.log2(math.sqrt(longest) / np.linalg.norm(queries, axis=1)))
    search = _Search(points, np.column_stack([queries * scale[:, None], np.zeros(len(queries))]), first_id, needed * scale, min(k, len(vectors)), relax)
    search.visit(build_tree(points, np.arange(len(vectors)), np.random.default_rng(3)), np.arange(len(queries)))
    score = np.einsum("qd,qkd->qk", queries, vectors[search.row], optimize=False)
    return search.row, np.where(search.row >= 0, score, -np.inf)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _of_one_length(vectors: pd.Series, step: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of the same length as one matrix, a bounded number at a time, with their places in `vectors`."""
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for at in np.array_split(places, math.ceil(len(places) / step)):
            yield at, np.stack(vectors.iloc[at])


def _home(pivots: dict[int, np.ndarray]) -> Callable[[Column], Column]:
    """The number of the nearest pivot of the same length, and the distance from it; -1 where there is none."""

    @F.pandas_udf("cell int, distance double")
    def home(vectors: pd.Series) -> pd.DataFrame:
        cell, distance = np.full(len(vectors), -1), np.zeros(len(vectors))
        for at, own in _of_one_length(vectors):
            if own.shape[1] in pivots:
                centres = pivots[own.shape[1]]
                cell[at] = np.argmin((centres**2).sum(axis=1) - 2 * own @ centres.T, axis=1)
                distance[at] = np.linalg.norm(own - centres[cell[at]], axis=1)
        return pd.DataFrame({"cell": cell, "distance": distance})

    return home


def _other_cells(pivots: dict[int, np.ndarray], radius: dict[int, np.ndarray], relax: float) -> Callable[..., Column]:
    """The cells, other than its home, that can hold a vector whose product with a query is the needed one or more.

    No vector of a cell has a larger product than the pivot by more than the query's length times the cell's radius.
    """

    @F.pandas_udf("array<int>")
    def others(vectors: pd.Series, home: pd.Series, needed: pd.Series) -> pd.Series:
        cells = np.empty(len(vectors), object)
        for at, own in _of_one_length(vectors):
            if own.shape[1] not in pivots:
                cells[at] = [[]] * len(at)
                continue
            norm, centres = np.linalg.norm(own, axis=1)[:, None], pivots[own.shape[1]]
            room = 1e-9 * norm * (np.linalg.norm(centres, axis=1) + radius[own.shape[1]])
            reached = own @ centres.T + norm * radius[own.shape[1]] / relax + room >= needed.to_numpy()[at][:, None]
            reached[np.arange(len(at)), home.to_numpy()[at]] = False
            for i, row in zip(at, reached, strict=True):
                cells[i] = np.flatnonzero(row).tolist()
        return pd.Series(cells)

    return others


def _search_cells(entries: DataFrame, sizes: DataFrame, queries: DataFrame, k: int, relax: float, shard_rows: int) -> DataFrame:
    """The k best entries for each query in each shard of its `cells`: query_id, vec_id, score.

    Entries of a large cell are dealt out into shards, and the queries that visit a cell into blocks.
    """
    keys = ("length", "cell")
    visits = queries.withColumn("cell", F.explode("cells")).drop("cells")
    blocks = visits.groupBy(*keys).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("blocks"))
    plan = saved(sizes.join(blocks, [*keys]).select(*keys, "shards", "blocks"), "visits")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda c, n: F.pmod(F.xxhash64(c), F.col(n)).cast("int")
    left = entries.join(plan, [*keys]).select(*keys, dealt("embedding", "shards").alias("shard"), each("blocks").alias("block"), "embedding", "ids")
    right = visits.join(plan, [*keys]).select(*keys, each("shards").alias("shard"), dealt("query_id", "blocks").alias("block"), "embedding", "query_id", "needed")

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = index["ids"].to_numpy()
        first_id = np.array([own[0] for own in ids])
        row, score = search_shard(np.stack(index["embedding"]), np.stack(asked["embedding"]), first_id, asked["needed"].to_numpy(), k + 1, relax)
        out = []
        for query, own, values in zip(asked["query_id"], row, score, strict=True):
            found = sorted((-s, i) for r, s in zip(own, values, strict=True) if r >= 0 for i in ids[r] if i != query)
            out += [(query, i, -s) for s, i in found[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    group = (*keys, "shard", "block")
    return left.groupBy(*group).cogroup(right.groupBy(*group)).applyInPandas(search, "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, relax: float = RELAX, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest other rows, for each row of `vectors` (vec_id, embedding) that is a query.

    `is_query` is a condition on vec_id. Scores are inner products in double precision; ties go
    to the smaller vec_id. relax=1 makes the search exact. Vectors that are NULL or zero, or hold
    NULL or non-finite numbers, and rows without an id take no part; repeated rows count once,
    and only vectors of the same length are compared. Further columns are ignored.

    Equal vectors are one entry of the index, with the k + 1 smallest of their ids: an answer
    never has room for more. Cells and their shards hold about `shard_rows` entries.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.filter("vec_id is not null").filter(_usable(F.col("embedding"))).distinct()
    same = W.partitionBy("embedding").orderBy("vec_id")
    entries = (
        rows.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    entries = saved(entries, "vectors")
    cells = min(math.ceil(entries.count() / shard_rows), MOST_PIVOTS)
    pivots: dict[int, np.ndarray] = {}
    if cells > 1:
        # The vectors with the smallest hashes are a random choice that is the same in every run.
        drawn = entries.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(cells).collect()
        for length in {len(r.embedding) for r in drawn}:
            pivots[length] = np.array([r.embedding for r in drawn if len(r.embedding) == length])
    located = lambda df: df.withColumn("home", _home(pivots)("embedding")).select("*", F.size("embedding").alias("length"), "home.*").drop("home")
    placed = saved(located(entries), "cells")
    size = (F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"), F.max("distance").alias("radius"))
    sizes = saved(placed.groupBy("length", "cell").agg(*size), "cell-sizes")
    queries = located(rows.filter(is_query).withColumnRenamed("vec_id", "query_id")).drop("distance")
    at_home = queries.select("query_id", "embedding", "length", F.array("cell").alias("cells"), F.lit(float("-inf")).alias("needed"))
    if not pivots:
        return _best(_search_cells(placed, sizes, at_home, k, relax, shard_rows), k)

    first = saved(_best(_search_cells(placed, sizes, at_home, k, relax, shard_rows), k), "nearest-at-home")
    radius = {length: np.zeros(len(own)) for length, own in pivots.items()}
    for r in sizes.filter("cell >= 0").collect():  # one row for each pivot at most
        radius[r.length][r.cell] = r.radius
    last = first.filter(F.col("rank") == k).select("query_id", F.col("score").alias("needed"))
    known = queries.join(last, "query_id", "left").withColumn("needed", F.coalesce("needed", F.lit(float("-inf"))))
    reached = known.withColumn("cells", _other_cells(pivots, radius, relax)("embedding", "cell", "needed")).drop("cell")
    further = _search_cells(placed, sizes, saved(reached.filter(F.size("cells") > 0), "queries"), k, relax, shard_rows)
    return _best(first.drop("rank").unionByName(further), k)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest vectors of every twentieth vector."""
    return nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
