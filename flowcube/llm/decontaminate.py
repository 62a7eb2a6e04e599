"""Benchmark decontamination: find passages of test items inside training documents.

Documents and test items are normalised alike: A-Z lower-cased, and words are runs of letters,
digits and non-ASCII characters. A passage is any run of `window` consecutive item words; an
item with fewer words is one passage as a whole. One Aho-Corasick automaton over the items
reads each document once, and the matches are mapped back to the original text.

The automaton works on numbered words and holds each item once, cut into blocks of half a window. Every
passage contains a whole block, so a block that occurs is extended to both sides as far as
document and item agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.store import saved, table

WINDOW = 10
PART_CHARS = 20_000_000

_WORD = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_NORMAL = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if b in _WORD else 0x20 for b in range(256))

HITS = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
    "items array<string>, spans array<struct<start:int,end:int>>"
)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


class Patterns:
    """The words of all test items. The automaton is built once in each Python worker."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window, self.block = window, (window + 1) // 2
        self.number: dict[bytes, int] = {}
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            if found := normal_words(text):
                own = np.array([self.number.setdefault(w, len(self.number) + 1) for w in found], np.int32)
                owners.setdefault(own.tobytes(), set()).update([] if item is None else [item])
        self.owners = list(owners.values())
        self.texts = [np.frombuffer(t, np.int32) for t in owners]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        """Blocks of words; a short item is one block. Each leads to the places (item, position) where it stands."""
        if not self.texts:
            return None
        out = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.next_place, self.place = [], []  # places of one block are chained, the last one first
        for item, text in enumerate(self.texts):
            size = self.block if len(text) >= self.window else len(text)
            for at in range(0, len(text) - size + 1, size):
                key = tuple(text[at : at + size].tolist())
                self.next_place.append(out.get(key, -1))
                self.place.append((item, at))
                out.add_word(key, len(self.place) - 1)
        self.next_place, self.place = np.array(self.next_place, np.int32), np.array(self.place, np.int32)
        out.make_automaton()
        return out

    def find(self, found: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside a passage, and the items whose passages occur."""
        items: set[str] = set()
        if self.automaton is None or not found:
            return np.zeros(0, int), items
        numbers = tuple(self.number.get(w, 0) for w in found)
        own = None
        change = np.zeros(len(found) + 1, int)
        reached: dict[tuple[int, int], int] = {}  # how far each item is known to agree, by how it lies over the document
        for end, place in self.automaton.iter(numbers):
            own = np.array(numbers, np.int32) if own is None else own
            while place >= 0:
                item, at = self.place[place].tolist()
                place = int(self.next_place[place])
                text = self.texts[item]
                size = self.block if len(text) >= self.window else len(text)
                start = end + 1 - size
                if reached.get((item, start - at), 0) > end:
                    continue
                first = start - _agreeing(own[:start][::-1], text[:at][::-1])
                last = end + 1 + _agreeing(own[end + 1 :], text[at + size :])
                reached[item, start - at] = last
                if last - first >= min(self.window, len(text)):
                    change[first] += 1
                    change[last] -= 1
                    items |= self.owners[item]
        return np.flatnonzero(np.cumsum(change[:-1]) > 0), items


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of both are equal."""
    n = min(len(a), len(b))
    other = a[:n] != b[:n]
    return int(other.argmax()) if other.any() else n


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that the runs of hit words cover."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.frombuffer(data.tobytes().translate(_NORMAL), np.uint8) != 0x20
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    ends = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": int(chars[starts[r[0]]]), "end": int(chars[ends[r[-1]]])} for r in runs]


def _parts(benchmark: DataFrame, window: int, part_chars: int) -> Iterator[Broadcast[Patterns]]:
    """The test items in parts of about `part_chars` characters, each ready for the tasks."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_chars))
    for number in range(parts):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == number).distinct().collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Patterns([tuple(r) for r in own], window))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_chars: int = PART_CHARS) -> DataFrame:
    """The rows of `docs`, with all their columns, that hold no passage of `benchmark`. See find_benchmark_passages."""

    def clean_of(shared: Broadcast[Patterns]) -> F.Column:
        return F.pandas_udf(lambda text: pd.Series([not len(shared.value.find(normal_words(t))[0]) for t in text], dtype=bool), "boolean")("text")

    before = None
    for shared in _parts(benchmark, window, part_chars):
        # Saved in between, so that a task never holds two parts.
        docs = docs if before is None else saved(docs.filter(clean_of(before)), "decontaminated")
        before = shared
    return docs.filter(clean_of(before))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_chars: int = PART_CHARS) -> DataFrame:
    """One row for each row of `docs` (doc_id, text), with the words that lie in passages of `benchmark` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurrence), n_items and items (the test
    items found, sorted as text), items_sha256 (digest of the comma-joined items), contaminated,
    and spans (character ranges of the original text).

    NULL and empty texts have no words and no hits. Test items without words have no passages;
    passages of items without an id count as hits but name no item. Repeated rows are judged
    each for itself, and further columns of either table are ignored.

    The test items go to every task, where they take about 15 bytes a character. A benchmark of more than `part_chars`
    characters is searched in parts, one after another, with the same result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    parts = _parts(benchmark, window, part_chars)
    first, found = next(parts), []
    for shared in parts:
        if not found:
            found.append(saved(_hits(rows, first), "benchmark-hits"))
        found.append(saved(_hits(rows, shared), "benchmark-hits"))
    if not found:
        return rows.mapInArrow(lambda batches: _reports(batches, lambda own, _: first.value.find(own)), HITS)
    name = [F.col("doc_id").alias("doc"), F.xxhash64("text").alias("tag")]
    merged = reduce(DataFrame.union, found).groupBy("doc", "tag").agg(
        F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    )
    known = rows.select("doc_id", "text", *name).alias("r").join(
        merged.alias("m"), F.col("r.doc").eqNullSafe(F.col("m.doc")) & (F.col("r.tag") == F.col("m.tag")), "left"
    )

    def told(_: list[bytes], row: dict) -> tuple[np.ndarray, set[str]]:
        return np.sort(np.array(row["hit"] or [], int)), {*(row["items"] or [])}

    return known.select("doc_id", "text", "hit", "items").mapInArrow(lambda batches: _reports(batches, told), HITS)


def _hits(rows: DataFrame, shared: Broadcast[Patterns]) -> DataFrame:
    """The words inside passages of one part of the benchmark, for the documents that have any."""
    kinds = pa.schema([("doc", pa.int64()), ("tag", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, tag, text in zip(*batch.columns, strict=True):
                hit, items = shared.value.find(normal_words(text.as_py()))
                if len(hit):
                    out.append({"doc": doc.as_py(), "tag": tag.as_py(), "hit": hit, "items": sorted(items)})
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    return rows.select("doc_id", F.xxhash64("text"), "text").mapInArrow(scan, "doc long, tag long, hit array<int>, items array<string>")


def _reports(batches: Iterator[pa.RecordBatch], find: Callable[[list[bytes], dict], tuple[np.ndarray, set[str]]]) -> Iterator[pa.RecordBatch]:
    """What `find` says about each row, in the columns of HITS."""
    for batch in batches:
        rows = []
        for i in range(len(batch)):
            row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
            found = normal_words(row["text"])
            hit, owners = find(found, row)
            names = sorted(owners)
            rows.append(
                {
                    "doc_id": row["doc_id"],
                    "n_words": len(found),
                    "n_hit": len(hit),
                    "n_items": len(names),
                    "items_sha256": hashlib.sha256(",".join(names).encode()).hexdigest(),
                    "contaminated": len(hit) > 0,
                    "items": names,
                    "spans": _spans(row["text"], hit) if len(hit) else [],
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("n_items", pa.int64()),
        ("items_sha256", pa.string()),
        ("contaminated", pa.bool_()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the passages of benchmark items that it holds."""
    return find_benchmark_passages(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
