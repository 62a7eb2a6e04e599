"""Remove long passages that occur more than once in a corpus, to the byte.

A passage is repeated if a string of `span` bytes starts anywhere else too. Sorting every suffix of
a large corpus is out of reach, and not needed: among any `span` bytes one short string has the
smallest hash, the same one wherever these bytes stand. Only suffixes at such anchors are looked
at. Anchors with equal surroundings are repeated as they are. Where the surroundings differ, a
sort of the suffixes after the anchor and of the reversed prefixes before it shows how far each
one agrees with any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.store import saved, table
from flowcube.llm.suffixsort import deep_shallow_order, neighbour_prefixes
from flowcube.llm.textbytes import Texts, chunks, mix, powers, prefix_hashes, span_hashes

SPAN = 200
CORE = 48
HASHED_BYTES = 1 << 17  # what is hashed at once stays in the processor's cache
SORT_ROWS = 20_000
CROWD_ROWS = 100_000

# What is known of an anchor's place; see _compare_surroundings.
_REPEATED, _OPEN, _SEEN, _CROWD_OPEN, _CROWD_SEEN = range(5)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of each `width` neighbouring values, from those of half as many, and so on."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def anchors(texts: Texts, span: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the strings of `core` bytes that are the smallest by hash in any `span` bytes of a text."""
    size, window = len(texts.data), span - core + 1
    prefix = prefix_hashes(texts.data)
    if size < span:
        return np.zeros(0, int), np.zeros(0, np.uint64), prefix
    _, down = powers(size)
    hashes = mix((prefix[core:] - prefix[:-core]) * down[: size - core + 1])
    rank = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    smallest = _sliding(rank, window, np.minimum)
    crossing = np.zeros(len(smallest) + 1, np.int32)
    np.add.at(crossing, np.maximum(0, texts.offsets[1:-1] - span + 1).clip(max=len(smallest)), 1)
    np.add.at(crossing, texts.offsets[1:-1].clip(max=len(smallest)), -1)
    smallest[np.cumsum(crossing[:-1]) > 0] = 0
    edge = np.zeros(window - 1, np.uint32)
    found = np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), window, np.maximum) == rank)
    return found, hashes[found], prefix


def _occurrences(docs: DataFrame, span: int, core: int) -> DataFrame:
    """Each text's anchors: anchor and surroundings (hashes), doc, place and mark.

    place packs the position and the bytes before and after it that belong to the surroundings. mark packs the
    text's hash, which tells rows with one doc_id apart, and how often both hashes occur in this text, 2 at most.
    """
    columns = ["anchor", "around", "doc", "place", "mark"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batches, size=HASHED_BYTES):
            at, anchor, prefix = anchors(texts, span, core)
            doc = np.searchsorted(texts.offsets, at, "right") - 1
            begin, end = texts.offsets[doc], texts.offsets[doc + 1]
            left, right = np.minimum(at - begin, span - core), np.minimum(end - at, span)
            around = span_hashes(prefix, at - left, at + right) ^ mix((left * 1024 + right).astype(np.uint64))
            order = np.lexsort((around, anchor, doc))
            fresh = np.ones(len(order), bool)
            a, b = order[1:], order[:-1]
            fresh[1:] = (doc[a] != doc[b]) | (anchor[a] != anchor[b]) | (around[a] != around[b])
            times = np.diff(np.r_[np.flatnonzero(fresh), len(order)])
            ids, tags = (texts.rows.column(c).to_numpy() for c in ("doc", "tag"))
            place = pack(at - begin, left, right)
            first = order[fresh]
            yield _batch(columns, anchor[first], around[first], ids[doc[first]], place[first], tags[doc[first]] * 4 + np.minimum(times, 2))
            more = order[~fresh]  # further occurrences within the text are repeated for certain
            none = np.zeros(len(more), np.uint64)
            yield _batch(columns, none, none, ids[doc[more]], place[more], tags[doc[more]] * 4)

    return docs.mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _batch(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64, copy=False).view(np.int64)) for c in columns], names)


def pack(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (at.astype(np.int64) * 256 + left) * 256 + right


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 16, (place >> 8) & 255, place & 255


def _compare_surroundings(occurrences: DataFrame, crowd_rows: int) -> DataFrame:
    """Sort out the anchors that occur more than once: anchor, doc, tag (the text's hash) and found (place and kind).

    _REPEATED places have equal surroundings elsewhere; _OPEN ones have not, but their anchor
    occurs elsewhere; _SEEN ones are one example of each repeated surroundings of an open anchor.
    An anchor with more than `crowd_rows` different surroundings is crowded: its places pass on as
    they come, as _CROWD_OPEN and _CROWD_SEEN, and are never gathered.
    """
    columns = ["anchor", "doc", "tag", "found"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)  # the last surroundings so far: one row stands for all
        group = np.zeros((5, 0), np.int64)  # the last anchor's surroundings so far, one row each
        crowded = None
        for batch in batches:
            rows = np.hstack([held, np.stack([batch.column(i).to_numpy() for i in range(5)])])
            if not rows.shape[1]:
                continue
            new = np.r_[True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])]
            first = np.flatnonzero(new)
            run_of = np.cumsum(new) - 1
            times = np.add.reduceat(rows[4] & 3, first)
            yield _found(columns, rows[:, times[run_of] > 1], _REPEATED)
            each = rows[:, first]
            each[4] = (each[4] & ~3) | np.minimum(times, 2)
            held, each = each[:, -1:], np.hstack([group, each[:, :-1]])
            closed = np.searchsorted(each[0], held[0, 0]) if each.shape[1] else 0
            group = each[:, closed:]
            yield from _settled(columns, each[:, :closed], crowded)
            if group.shape[1] > crowd_rows or (group.shape[1] and group[0, 0] == crowded):
                crowded = group[0, 0]
                yield from _settled(columns, group, crowded)
                group = group[:, :0]
        yield from _settled(columns, np.hstack([group, held]), crowded)

    ordered = occurrences.filter("mark & 3 > 0").repartition("anchor").sortWithinPartitions("anchor", "around")
    return ordered.mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _found(columns: list[str], rows: np.ndarray, kind: np.ndarray | int) -> pa.RecordBatch:
    return _batch(columns, rows[0], rows[2], rows[4] >> 2, rows[3] * 8 + kind)


def _settled(columns: list[str], each: np.ndarray, crowded: int | None) -> Iterator[pa.RecordBatch]:
    """Pass on different surroundings: all of the crowded anchor, and those of others that are open."""
    crowd = each[0] == crowded if crowded is not None else np.zeros(each.shape[1], bool)
    own = each[:, crowd]
    yield _found(columns, own, np.where(own[4] & 3 > 1, _CROWD_SEEN, _CROWD_OPEN))
    yield _open(columns, each[:, ~crowd])


def _open(columns: list[str], each: np.ndarray) -> pa.RecordBatch:
    """Of anchors with several surroundings, some of them single: all surroundings."""
    if not each.shape[1]:
        return _batch(columns, *[np.zeros(0, np.int64)] * 4)
    first = np.flatnonzero(np.r_[True, each[0, 1:] != each[0, :-1]])
    size = np.diff(np.r_[first, each.shape[1]])
    single = np.minimum.reduceat(each[4] & 3, first) == 1
    kept = each[:, np.repeat((size > 1) & single, size)]
    return _found(columns, kept, np.where(kept[4] & 3 > 1, _SEEN, _OPEN))


def agreeing_spans(left: np.ndarray, left_size: np.ndarray, right: np.ndarray, right_size: np.ndarray, group: np.ndarray, span: int, core: int) -> tuple[np.ndarray, np.ndarray]:
    """How far before and after its anchor each row is covered by strings of `span` bytes that another row of its group has too.

    left holds the reversed bytes before the anchor, right those after its core, both plus one and
    padded with 0. Rows that agree on n bytes after the anchor are neighbours in the sorted order,
    and so are those that agree before it; for each start of a string both must hold.
    """
    n = len(group)
    before, after = np.full(n, -1), np.full(n, -1)
    ranks, shared = [], []
    for strings, size in ((left, left_size), (right, right_size)):
        order = deep_shallow_order(strings, group)
        rank = np.empty(n, int)
        rank[order] = np.arange(n)
        ranks.append(rank)
        shared.append(neighbour_prefixes(strings, size, group, order))
    for start in range(span - core + 1):
        rest = span - core - start
        able = np.flatnonzero((left_size >= start) & (right_size >= rest))
        key = np.cumsum(shared[0] < start)[ranks[0][able]] * (n + 1) + np.cumsum(shared[1] < rest)[ranks[1][able]]
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        hit = able[order[np.r_[same, False] | np.r_[False, same]]]
        before[hit] = start
        after[hit] = np.maximum(after[hit], span - start)
    return before, after


def _windows(around: bytes, left: int, span: int, reach: int) -> Iterator[tuple[int, bytes]]:
    """The digest of each string of `span` bytes that holds an anchor, and how far before the anchor it starts: `reach` at most."""
    for before in range(max(0, left + span - len(around)), min(left, reach) + 1):
        yield before, hashlib.blake2b(around[left - before : left - before + span], digest_size=16).digest()


class _Neighbours:
    """Finds equal strings in a sorted stream of rows, with one row in memory."""

    def __init__(self) -> None:
        self.last: pd.DataFrame | None = None
        self.known = False

    def repeated(self, frame: pd.DataFrame) -> pd.DataFrame:
        """The rows so far that have an equal neighbour, but for the last row, which waits for the next frame."""
        rows = frame if self.last is None else pd.concat([self.last, frame], ignore_index=True)
        digests = rows["around"].to_numpy()
        same = digests[1:] == digests[:-1]
        hit = np.r_[self.known, same] | np.r_[same, False]
        self.last, self.known = rows.iloc[-1:], bool(hit[-1])
        return rows.iloc[:-1][hit[:-1]]

    def rest(self) -> pd.DataFrame | None:
        return self.last if self.known else None


def _resolve(docs: DataFrame, compared: DataFrame, span: int, core: int) -> DataFrame:
    """Repeated spans (doc, tag, start, end) around open anchors.

    The surroundings of an anchor are sorted together. Those of a crowded anchor are too many for
    that, so each of their strings of `span` bytes goes its own way, by its digest.
    """
    asked = compared.filter(F.col("found").bitwiseAND(7) != _REPEATED).groupBy("doc", "tag").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list("found").alias("places")
    )
    texts = docs.join(asked.hint("merge"), ["doc", "tag"])  # grows with the corpus: never broadcast
    kinds = pa.schema([*((c, pa.int64()) for c in ("anchor", "doc", "tag", "place")), ("around", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = (batch.column("text")[row].as_py() or "").encode()
                marks = batch.column("places")[row].values.to_numpy()
                names, own = batch.column("anchors")[row].values.to_numpy(), (batch.column("doc")[row].as_py(), batch.column("tag")[row].as_py())
                at, left, right = unpack(marks >> 3)
                around = [text[a - b : a + c] for a, b, c in zip(at.tolist(), left.tolist(), right.tolist(), strict=True)]
                crowd = (marks & 7) >= _CROWD_OPEN
                given = 0  # A string may hold several crowded anchors, but goes out once: those that start before this place are out.
                for k in np.flatnonzero(crowd)[np.argsort(at[crowd])]:
                    found = list(_windows(around[k], int(left[k]), span, int(at[k]) - given))
                    if not found:
                        continue
                    start = at[k] - np.array([before for before, _ in found], np.int64)
                    given = int(start[0]) + 1
                    place = pack(start, 0, 0) * 8 + (marks[k] & 7)
                    digests = [d for _, d in found]
                    yield rows(own, np.frombuffer(b"".join(d[:8] for d in digests), np.int64), place, digests)
                yield rows(own, names[~crowd], marks[~crowd], [a for a, c in zip(around, crowd, strict=True) if not c])

    def rows(own: tuple[int, int], anchor: np.ndarray, place: np.ndarray, around: list[bytes]) -> pa.RecordBatch:
        same = (pa.array(np.full(len(place), x)) for x in own)
        return pa.RecordBatch.from_arrays([pa.array(anchor), *same, pa.array(place), pa.array(around, pa.binary())], schema=kinds)

    def agree(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, neighbours = None, _Neighbours()
        for frame in frames:
            crowd = (frame["place"] & 7) >= _CROWD_OPEN
            if crowd.any():
                yield strings(neighbours.repeated(frame[crowd]))
                frame = frame[~crowd]
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if len(rest) >= SORT_ROWS:
                closed = int(np.searchsorted(rest["anchor"], rest["anchor"].iloc[-1]))
                if closed:
                    yield spans(rest.iloc[:closed])
                    rest = rest.iloc[closed:]
        if rest is not None and len(rest):
            yield spans(rest)
        if neighbours.rest() is not None:
            yield strings(neighbours.rest())

    def strings(frame: pd.DataFrame) -> pd.DataFrame:
        marks = frame["place"].to_numpy()
        start, _, _ = unpack(marks >> 3)
        return pd.DataFrame({"doc": frame["doc"].to_numpy(), "tag": frame["tag"].to_numpy(), "start": start, "end": start + span})[(marks & 7) == _CROWD_OPEN]

    def spans(frame: pd.DataFrame) -> pd.DataFrame:
        marks = frame["place"].to_numpy()
        at, left_size, right_size = unpack(marks >> 3)
        left, right = np.zeros((len(frame), span - core), np.uint8), np.zeros((len(frame), span - core), np.uint8)
        for i, (around, size) in enumerate(zip(frame["around"], left_size, strict=True)):
            text = np.frombuffer(around, np.uint8) + np.uint8(1)
            left[i, :size] = text[:size][::-1]
            right[i, : len(text) - size - core] = text[size + core :]
        before, after = agreeing_spans(left, left_size, right, right_size - core, frame["anchor"].to_numpy(), span, core)
        out = pd.DataFrame({"doc": frame["doc"].to_numpy(), "tag": frame["tag"].to_numpy(), "start": at - before, "end": at + after})
        return out[((marks & 7) == _OPEN) & (before >= 0)]

    around = texts.select("doc", "tag", "text", "anchors", "places").mapInArrow(cut, "anchor long, doc long, tag long, place long, around binary")
    return around.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(agree, "doc long, tag long, start long, end long")


def _cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    out = []
    for own, a, b in zip(text, starts, ends, strict=True):
        data = (own or "").encode()
        if a is None or not len(a):
            out.append((len(data), 0, 0, hashlib.sha256(data).hexdigest(), own or ""))
            continue
        order = np.argsort(a)
        a, b = np.asarray(a)[order], np.maximum.accumulate(np.asarray(b)[order])
        new = np.r_[True, a[1:] > b[:-1]]
        begins, stops = a[new], b[np.r_[new[1:], True]]
        kept = b"".join(data[x:y] for x, y in zip([0, *stops], [*begins, len(data)], strict=True))
        out.append((len(data), len(data) - len(kept), len(begins), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def remove_repeats(docs: DataFrame, span: int = SPAN, core: int = CORE, crowd_rows: int = CROWD_ROWS) -> DataFrame:
    """Add n_bytes, n_removed, n_spans, kept_sha256 and text to each row of `docs`, in a struct `cut` beside the struct `row`.

    `row` holds the row as it was, whatever its columns; doc_id and text are needed. Every UTF-8
    byte that a repeated string of `span` bytes covers is removed. kept_sha256 is the digest of
    the other bytes, and `cut.text` leaves out characters of which only a part is kept. NULL texts are empty. Texts of fewer than `span` bytes stay.
    Rows that repeat a text repeat all its strings, so they lose them all. `core` trades the
    number of anchors (few if small) against chance meetings (few if large), and `crowd_rows` bounds what is sorted together; results are the same.
    """
    if not core < span < 256:
        raise ValueError("core must be below span, and span below 256")
    rows = docs.select(F.struct("*").alias("row"))
    own = rows.select(
        F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-1)).alias("doc"),
        F.shiftrightunsigned(F.xxhash64("row.text"), 3).alias("tag"),
        F.col("row.text").alias("text"),
        "row",
    )
    texts = own.select("doc", "tag", "text")
    occurrences = saved(_occurrences(texts, span, core), "anchors")
    compared = saved(_compare_surroundings(occurrences, crowd_rows), "repeated-anchors")
    at, left, right = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    elsewhere = compared.filter(F.col("found").bitwiseAND(7) == _REPEATED).select("doc", "tag", F.shiftright("found", 3).alias("place"))
    within = occurrences.filter("mark & 3 = 0").select("doc", F.shiftright("mark", 2).alias("tag"), "place")
    whole = elsewhere.union(within).select("doc", "tag", (at - left).alias("start"), (at + right).alias("end"))
    spans = whole.filter(F.col("end") - F.col("start") >= span).union(_resolve(texts, compared, span, core))
    listed = spans.groupBy("doc", "tag").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    kinds = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    return own.join(listed.hint("merge"), ["doc", "tag"], "left").select("row", F.pandas_udf(_cut, kinds)("text", "starts", "ends").alias("cut"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    found = remove_repeats(table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
