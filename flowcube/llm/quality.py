"""Quality classifier: ridge regression on random Fourier features, with isotonic calibration.

Each text becomes a few statistics of its characters, words and lines. Random Fourier features
of these approximate a Gaussian kernel, so a linear fit in them is a kernel machine. The normal
equations are summed within each partition and then added up, for four folds apart: each fold
is scored by the fit of the other three, and these scores calibrate the final one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.store import saved, table
from flowcube.llm.textbytes import LOWER, WHITESPACE, Texts, byte_set, chunks, prefix_hashes, span_hashes, words

FEATURES = 192
FOLDS = 4
KERNEL_WIDTH = 3.0
RIDGE = 1e-3

_CLASSES = np.zeros(256, np.uint8)
for _k, _chars in enumerate((range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b"\t\x0b\x0c\r ", b"\n", b".,;:'\"?()-", b"!", range(0x80, 0x100)), 1):
    _CLASSES[list(_chars)] = _k
_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

STATISTICS = (
    "lower", "upper", "digits", "blanks", "newlines", "marks", "exclamations", "non_ascii", "symbols",
    "size", "word_length", "letterless_words", "odd_word_ends", "repeated_words", "new_words", "sentence_length",
)


def text_statistics(texts: Texts) -> np.ndarray:
    """One row of STATISTICS for each text: shares of character classes, then shapes of its words."""
    n = len(texts)
    size = np.diff(texts.offsets)
    doc = np.repeat(np.arange(n), size)
    counts = np.bincount(doc * 9 + _CLASSES[texts.data], minlength=9 * n).reshape(n, 9)
    shares = counts / np.maximum(size, 1)[:, None]
    starts, ends, first = words(texts, WHITESPACE)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(n), n_words)
    per_word = lambda values: np.bincount(owner, values, n) / np.maximum(n_words, 1)
    letters = np.r_[0, np.cumsum(_LETTER[texts.data], dtype=np.int32)]
    hashes = span_hashes(prefix_hashes(LOWER[texts.data]), starts, ends)
    last = _CLASSES[texts.data[ends - 1]] if len(ends) else np.zeros(0, np.uint8)
    repeated = np.zeros(len(starts))
    repeated[2:] = (hashes[2:] == hashes[1:-1]) | (hashes[2:] == hashes[:-2])
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
    stops = np.bincount(doc, np.isin(texts.data, list(b".!?")), n)
    return np.column_stack(
        [
            shares[:, 1:],
            shares[:, 0],
            np.log1p(size),
            np.log1p(per_word(ends - starts)),
            per_word(letters[ends] == letters[starts]),
            per_word((last == 0) | (last == 7)),
            per_word(repeated),
            np.log1p(distinct) / np.log1p(np.maximum(n_words, 1)),
            np.log1p(n_words / (stops + 1)),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Scales the statistics, maps them to Fourier features, weighs these, and calibrates the sum."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(z)), waves])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), *self.steps), 0, 1)


def isotonic(value: np.ndarray, label_sum: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the non-decreasing mean labels nearest to the given ones, at their mean values."""
    blocks: list[list[float]] = []
    for x, y, n in zip(value, label_sum, count, strict=True):
        blocks.append([x * n, y, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            top = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], top, strict=True)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the text's statistics, for each row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batches):
            values = text_statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), *(pa.array(v) for v in values.T)], ["doc_id", *STATISTICS]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)
    )


def _solve(sums: np.ndarray) -> np.ndarray:
    left, right = sums[:, :-1], sums[:, -1]
    n = max(left[0, 0], 1)
    return np.linalg.solve(left + np.eye(len(left)) * RIDGE * n / len(left), right)


def train_quality(measured: DataFrame, features: int = FEATURES, seed: int = 11) -> QualityModel:
    """Fit on all rows of `measured` (doc_id, STATISTICS, label 0 or 1).

    Without rows of both labels every text scores 0.5, or the only label there is.
    """
    moments = measured.agg(
        F.count("*"), F.avg("label"), *(f(s) for s in STATISTICS for f in (F.avg, F.stddev_pop))
    ).first()
    mean = np.array([x or 0.0 for x in moments[2::2]])
    scale = np.array([max(x or 0.0, 1e-3) for x in moments[3::2]])
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean, scale, rng.normal(0, 1 / KERNEL_WIDTH, (len(STATISTICS), features)), rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1)
    )
    if not moments[0] or moments[1] in (0, 1):
        only = 0.5 if not moments[0] else float(moments[1])
        return replace(model, steps=(np.array([0.0]), np.array([only])))
    folded = measured.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int"))

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, features + 1, features + 2))
        for frame in frames:
            x = model.features(frame[list(STATISTICS)].to_numpy())
            y = frame["label"].to_numpy(float)
            for fold in range(FOLDS):
                own = frame["fold"].to_numpy() == fold
                sums[fold] += x[own].T @ np.column_stack([x, y])[own]
        if sums.any():
            fold, row = np.indices(sums.shape[:2])
            yield pd.DataFrame({"fold": fold.ravel(), "row": row.ravel(), "sums": list(sums.reshape(-1, features + 2))})

    def added(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"fold": [key[0]], "row": [key[1]], "sums": [np.sum(np.stack(frame["sums"]), axis=0)]})

    kind = "fold int, row int, sums array<double>"
    total = np.zeros((FOLDS, features + 1, features + 2))
    for r in folded.mapInPandas(equations, kind).groupBy("fold", "row").applyInPandas(added, kind).collect():
        total[r.fold, r.row] = r.sums
    everything = total.sum(axis=0)
    others = [replace(model, weights=_solve(everything - total[k])) for k in range(FOLDS)]

    def by_the_others(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = frame[list(STATISTICS)].to_numpy()
            raw = np.zeros(len(frame))
            for fold in range(FOLDS):
                own = frame["fold"].to_numpy() == fold
                raw[own] = others[fold].raw(x[own])
            yield pd.DataFrame({"value": np.round(np.clip(raw, -1, 2), 3), "label": frame["label"].to_numpy(float)})

    scored = folded.mapInPandas(by_the_others, "value double, label double")
    bins = scored.groupBy("value").agg(F.sum("label").alias("positive"), F.count("*").alias("n")).toPandas().sort_values("value")
    steps = isotonic(*(bins[c].to_numpy(float) for c in ("value", "positive", "n")))
    return replace(model, weights=_solve(everything), steps=steps)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each row of `docs` (doc_id, text, learn) after learning from `labels` (doc_id, label 0 or 1).

    Only documents with `learn` true teach the model. Returns doc_id, learn, score and predicted.
    NULL and empty texts have statistics too (all zero) and are scored by them. Repeated rows are
    judged each for itself; labels other than 0 and 1 are left out, and further columns ignored.
    """
    measured = saved(measure(docs), "quality-statistics")
    taught = docs.select(F.col("doc_id").cast("long"), "learn").filter("learn").distinct()
    known = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("double")).filter("label in (0, 1)")
    shared = docs.sparkSession.sparkContext.broadcast(train_quality(measured.join(known, "doc_id").join(taught, "doc_id", "left_semi")))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            value = shared.value.score(frame[list(STATISTICS)].to_numpy())
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": value, "predicted": (value >= 0.5).astype(np.int32)})

    return measured.mapInPandas(score, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """The rows of `docs`, with all their columns, that score 0.5 or more after learning as in score_quality.

    `learn` is a condition on the columns of `docs`.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("double")).filter("label in (0, 1)")
    model = train_quality(saved(measure(docs.filter(learn)).join(known, "doc_id"), "quality-statistics"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def good(text: pd.Series) -> pd.Series:
        rows = pa.RecordBatch.from_arrays([pa.array(text, pa.string())], ["text"])
        return pd.Series(np.concatenate([shared.value.score(text_statistics(t)) >= 0.5 for t in chunks(iter([rows]))] or [np.zeros(0, bool)]))

    return docs.filter(F.pandas_udf(good, "boolean")("text"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document. A third of them, by a checksum of the id, never teaches the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, tables, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    labels = table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
