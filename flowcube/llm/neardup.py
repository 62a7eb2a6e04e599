"""Near-duplicate documents by a chosen-path join over minwise tokens.

A document is its set of word shingles. Sets are compared where they meet: every tree sends a set
to the node of one of its minwise tokens, and a node that is still large branches again by two
further tokens, so that similar sets stay together somewhere while others part. Small nodes
compare all their sets by their tokens. Short documents have too few shingles for that to be sure,
so sets that differ in one shingle are also joined directly. What looks alike forms a family, and families compare
their full sets, so every link in the result is confirmed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.components import connected_components
from flowcube.llm.store import named, saved, table
from flowcube.llm.textbytes import LOWER, WHITESPACE, Texts, chunks, mix, prefix_hashes, span_hashes, words

TOKENS = 64
TREES = 8
DEPTH = 5
NODE_ROWS = 400
ALIKE_SHARE = 0.6
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 2_000_000

_EDGES = np.arange(TOKENS, dtype=np.uint64) << np.uint64(64 - TOKENS.bit_length() + 1)


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `width` words.

    A-Z is lower-cased. A text of fewer words is one shingle as a whole; one without words has none.
    """
    starts, ends, first = words(texts, WHITESPACE)
    word = span_hashes(prefix_hashes(LOWER[texts.data]), starts, ends)
    factor = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    full = np.zeros(max(0, len(word) - width + 1), np.uint64)
    for k in range(width):
        full += word[k : k + len(full)] * factor[k]
    full = mix(full)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(full[a : b - width + 1]))
        elif b > a:
            out.append(mix(np.sum(word[a:b] * factor[: b - a], keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _profiles(docs: DataFrame, width: int, short: int) -> DataFrame:
    """doc_id, the size of its set, two hashes of the whole set, and its minwise tokens.

    Sets of up to `short` shingles also have both hashes of the set without each one shingle.
    """
    kinds = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("tokens", pa.binary()), *((c, pa.list_(pa.int64())) for c in ("less_a", "less_b"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batches):
            sets = shingle_sets(texts, width)
            sums = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64)
            tokens = [(s[np.searchsorted(s, _EDGES) % len(s)] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes() if len(s) else None for s in sets]
            columns = [pa.array([len(s) for s in sets], pa.int64()), *(pa.array(v.view(np.int64)) for v in np.ascontiguousarray(sums.T))]
            less = [[(a - s).view(np.int64), (b - mix(s)).view(np.int64)] if len(s) <= short else [None, None] for s, (a, b) in zip(sets, sums, strict=True)]
            columns += [pa.array(tokens, pa.binary()), *(pa.array(v, pa.list_(pa.int64())) for v in zip(*less, strict=True))]
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), *columns], schema=kinds)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, tokens binary, less_a array<long>, less_b array<long>")


def grouped(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal keys, from frames that are sorted by them; a group may span frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        values = frame[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield frame.iloc[a:b]
        rest = frame.iloc[bounds[-1] :]
    if rest is not None and len(rest):
        yield rest


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as the square matrix `alike` does, one fewer than rows at most."""
    left = np.ones(len(alike), bool)
    out = []
    for root in range(len(alike)):
        queue = [root] if left[root] else []
        left[root] = False
        while queue:
            at = queue.pop()
            more = np.flatnonzero(alike[at] & left)
            left[more] = False
            out += [(at, int(m)) for m in more]
            queue += more.tolist()
    return out


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that may be similar: the trees, then the comparison of tokens within nodes."""
    similarity = percent / 100
    token = lambda seed: F.conv(F.hex(F.substring("tokens", F.pmod(seed, F.lit(TOKENS)).cast("int") * 4 + 1, 4)), 16, 10)
    child = lambda node, salt: F.xxhash64(node, F.lit(salt), token(F.xxhash64(node, F.lit(salt)))).alias("node")
    rows = sets.select(F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("parent"), "doc_id", "tokens")
    # Each tree begins with a token of its own, as far from the others' as can be.
    start = F.xxhash64("parent", token(F.col("parent") * (TOKENS // TREES))).alias("node")
    rows = rows.select(start, "doc_id", F.lit(0).cast("long").alias("before"))
    ready = []
    for depth in range(1, DEPTH + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.max("before").alias("before")).filter("size > 1")
        rows = saved(rows.select("node", "doc_id").join(sizes, "node"), "tree-nodes")
        # Sets that a branch hardly parts are alike.
        settled = (F.col("size") <= NODE_ROWS) | (F.col("size") > ALIKE_SHARE * F.col("before")) & (F.col("before") > 0)
        ready.append(rows if depth == DEPTH else rows.filter(settled))
        large = rows.filter(~settled)
        if depth == DEPTH or large.isEmpty():
            break
        branches = large.join(sets.select("doc_id", "tokens"), "doc_id")
        further = F.explode(F.array(child(F.col("node"), 1), child(F.col("node"), 2))).alias("node")
        rows = branches.select("doc_id", F.col("size").alias("before"), further)
    nodes = ready[0]
    for more in ready[1:]:
        nodes = nodes.union(more)
    # What is still large by now is taken for one family; its full sets are compared all the same.
    crowded = nodes.filter(F.col("size") > NODE_ROWS)
    stars = crowded.join(crowded.groupBy("node").agg(F.min("doc_id").alias("b")), "node").select(F.col("doc_id").alias("a"), "b")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple[int, int]] = []
        for node in grouped(frames, ["node"]):
            ids, size = node["doc_id"].to_numpy(), node["n_shingles"].to_numpy()
            tokens = np.frombuffer(b"".join(node["tokens"]), np.uint32).reshape(-1, TOKENS)
            common = np.stack([(tokens == t).mean(axis=1) for t in tokens])
            smaller, larger = np.minimum.outer(size, size), np.maximum.outer(size, size)
            independent = TOKENS * -np.expm1(-smaller / TOKENS)
            least = similarity - 4.5 * np.sqrt(similarity * (1 - similarity) / independent)
            out += [(int(ids[a]), int(ids[b])) for a, b in spanning_links((common >= least) & (100 * smaller >= percent * larger))]
            if len(out) > 50_000:
                yield pd.DataFrame(out, columns=["a", "b"])
                out = []
        yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    small = nodes.filter(F.col("size") <= NODE_ROWS).select("node", "doc_id").join(sets, "doc_id")
    return small.repartition("node").sortWithinPartitions("node").mapInPandas(compare, "a long, b long").union(stars)


def _one_apart(sets: DataFrame) -> DataFrame:
    """Links (a, b) between short sets of which one has a single shingle more."""
    less = F.explode(F.arrays_zip("less_a", "less_b")).alias("less")
    larger = sets.filter("less_a is not null").select(F.col("first_id").alias("a"), (F.col("n_shingles") - 1).alias("n_shingles"), less)
    larger = larger.select("a", "n_shingles", F.col("less.less_a").alias("set_a"), F.col("less.less_b").alias("set_b"))
    return larger.join(sets.withColumnRenamed("first_id", "b"), ["set_a", "set_b", "n_shingles"]).select("a", "b")


def _confirmed(docs: DataFrame, families: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all documents of a family which full sets connect.

    A family of many or long documents is dealt into blocks, by `sizes` (node, n_shingles), and
    every two blocks meet in one task. Each task gives out links that connect what it found
    connected, so none gets lost and no group emits all pairs.
    """
    needed = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = families.join(sizes, "node").groupBy("root").agg(F.ceil(needed).cast("int").alias("blocks"))
    members = families.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # The members grow with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(members.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found = pa.array([s.tobytes() for s in shingle_sets(part, width)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.rows.column(c) for c in ("doc_id", "root", "blocks", "block")), found], ["doc_id", "root", "blocks", "block", "shingles"])

    hashed = texts.select("doc_id", "root", "blocks", "block", "text").mapInArrow(sets, "doc_id long, root long, blocks int, block int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = hashed.select("doc_id", "root", "block", "shingles", other.alias("other")).select(
        "doc_id", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "shingles"
    )

    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for family in grouped(frames, ["root", "low", "high"]):
            ids = family["doc_id"].to_numpy()
            alike = similar_sets([np.frombuffer(s, np.uint64) for s in family["shingles"]], percent)
            yield pd.DataFrame([(ids[a], ids[b]) for a, b in spanning_links(alike)], columns=["a", "b"], dtype="int64")

    keys = ["root", "low", "high"]
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(confirm, "a long, b long")


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets share `percent` of their union at least, by exact counts."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    if len(row):
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for low in range(0, int(column[-1]) + 1, step):
            a, b = np.searchsorted(column, [low, low + step])
            held = np.zeros((len(sets), min(step, int(column[-1]) + 1 - low)), np.float32)
            held[row[a:b], column[a:b] - low] = 1
            common += held @ held.T
    return 100 * common >= percent * (np.add.outer(size, size) - common)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    Two documents are linked if their sets of `width`-word shingles share `percent` of their
    union at least. component_id is the smallest doc_id that links reach, and kept marks it.
    NULL, empty and blank texts have no shingles and no links. Documents with equal sets are one
    entry from the start, however many they are. Rows with a NULL doc_id have no component and
    are kept; rows that repeat a doc_id share its component. Further columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    # Similar sets with up to so many shingles in their union are equal or one shingle apart.
    short = math.ceil(200 / (100 - percent)) - 1 if percent < 100 else 0
    profiles = saved(_profiles(rows, width, short), "shingle-profiles")
    same = ["set_a", "set_b", "n_shingles"]
    sets = saved(
        profiles.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("tokens", "less_a", "less_b"))),
        "distinct-sets",
    )
    # Different sets of fewer shingles than this share less than `percent` of their union.
    least = math.ceil(percent / (100 - percent)) if percent < 100 else 1 << 62
    comparable = sets.filter(F.col("n_shingles") >= least).groupBy(F.col("first_id").alias("doc_id")).agg(F.max(F.struct("n_shingles", "tokens")).alias("s")).select("doc_id", "s.*")
    apart = _one_apart(sets.filter(F.col("n_shingles").between(least, short)))
    families = saved(connected_components(_families(comparable, percent).union(apart)), "families")
    sizes = sets.select(F.col("first_id").alias("node"), "n_shingles")
    joined = connected_components(_confirmed(rows, families, sizes, width, percent))
    roots = sets.join(joined, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("root", "first_id").alias("component_id"))
    found = profiles.join(roots, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs`, with all their columns, without those that near_duplicates doesn't keep."""
    dropped = near_duplicates(docs, width, percent).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*map(named, docs.columns))


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of every document whose sets of three-word shingles overlap by 85%."""
    return near_duplicates(table(spark, tables, "documents"), width=3, percent=85)
