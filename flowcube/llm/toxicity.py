"""Toxicity by multiple-instance learning: document labels teach the scores of sentences.

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its
words and their first letters, which inflected and compound forms share, and the noisy-or of all sentences, 1 - prod(1 - p), is the document's score. Training
fits that document score to document labels; the sentence scores then say where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.store import table
from flowcube.llm.textbytes import LOWER, Texts, byte_set, chunks, prefix_hashes, span_hashes, words

BITS = 19
PREFIXES = (4, 5)
MAX_SAMPLE = 12_000
MAX_SENTENCE_WORDS = 40
MIN_DOCUMENTS = 5

_SEPARATOR = ~byte_set((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
_SENTENCE_END = byte_set((ord("."), ord(".")), (ord("!"), ord("!")), (ord("?"), ord("?")), (ord("\n"), ord("\n")))

SCORES = (
    "doc_id long, score double, predicted int, n_sentences int, "
    "offending array<struct<start:int,sentence:string,score:double>>"
)


@dataclass
class Sentences:
    """Features of some texts' words, by sentence. A sentence is cut after MAX_SENTENCE_WORDS words."""

    feature: np.ndarray
    first_feature: np.ndarray
    first_sentence: np.ndarray
    start: np.ndarray
    end: np.ndarray


def sentences(texts: Texts) -> Sentences:
    starts, ends, first = words(texts, _SEPARATOR)
    prefix = prefix_hashes(LOWER[texts.data])
    parts = [span_hashes(prefix, starts, ends), *(~span_hashes(prefix, starts, np.minimum(ends, starts + k)) for k in PREFIXES)]
    feature = (np.column_stack(parts).ravel() >> np.uint64(64 - BITS)).astype(np.int32)
    breaks = np.r_[0, np.cumsum(_SENTENCE_END[texts.data], dtype=np.int32)]
    new = np.ones(len(starts), bool)
    new[1:] = breaks[starts[1:]] != breaks[starts[:-1]]
    new[first[:-1][first[:-1] < len(starts)]] = True
    at = np.arange(len(starts))
    begun = np.maximum.accumulate(np.where(new, at, 0)) if len(at) else at
    new |= (at - begun) % MAX_SENTENCE_WORDS == 0
    opening = np.flatnonzero(new)
    closing = np.r_[opening[1:], len(starts)][: len(opening)] - 1
    return Sentences(feature, opening * len(parts), np.searchsorted(opening, first), starts[opening], ends[closing])


@dataclass
class SentenceModel:
    """Logistic weights for sentences, joined by noisy-or into a document score."""

    weights: np.ndarray
    bias: float

    def sentence_logits(self, feature: np.ndarray, first_feature: np.ndarray) -> np.ndarray:
        if not len(first_feature):
            return np.zeros(0)
        return np.add.reduceat(self.weights[feature], first_feature) + self.bias


def noisy_or(logits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """1 - prod(1 - sigmoid(z)) over each document's sentences; 0 where there are none."""
    total = np.r_[0.0, np.cumsum(np.logaddexp(0, logits))]
    return -np.expm1(-np.maximum(0, total[first[1:]] - total[first[:-1]]))


def fit_sentence_model(bags: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 20, seed: int = 7) -> SentenceModel:
    """Fit document labels with Adagrad. bags: label, features and features per sentence of each document.

    Only features that toxic documents hold clearly more often than others get a weight: in
    MIN_DOCUMENTS documents at least, and three standard deviations above their share. Without both labels present
    the model only has a bias, and every document gets nearly the share of toxic ones.
    """
    bags = [b for b in bags if len(b[2])]
    labels = np.array([b[0] for b in bags], float)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    per_doc = np.mean([len(b[2]) for b in bags]) if bags else 1.0
    model = SentenceModel(np.zeros(1 << BITS), float(np.log(np.expm1(-np.log1p(-share) / per_doc))))
    if not 0 < labels.sum() < len(labels):
        return model
    seen, toxic = np.zeros((2, 1 << BITS))
    for label, feature, _ in bags:
        own = np.unique(feature)
        seen[own] += 1
        toxic[own] += label
    known = (seen >= MIN_DOCUMENTS) & (toxic - seen * share > 3 * np.sqrt(seen * share + 1))
    squares, bias_square = np.full(1 << BITS, 1e-4), 1e-4
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for part in np.array_split(order, max(1, len(bags) // 256)):
            feature = np.concatenate([bags[i][1] for i in part])
            lengths = np.concatenate([bags[i][2] for i in part])
            first = np.r_[0, np.cumsum([len(bags[i][2]) for i in part])]
            z = model.sentence_logits(feature, np.r_[0, np.cumsum(lengths)[:-1]])
            score = np.clip(noisy_or(z, first), 1e-9, 1)
            pull = np.where(labels[part] > 0, -(1 - score) / score, 1.0)
            slope = np.repeat(pull, np.diff(first)) / (1 + np.exp(-z)) / len(part)
            step = np.bincount(feature, np.repeat(slope, lengths), 1 << BITS) * known + 2e-5 * model.weights
            squares += step**2
            model.weights -= 0.15 * step / np.sqrt(squares)
            bias_square += slope.sum() ** 2
            model.bias -= 0.15 * slope.sum() / np.sqrt(bias_square)
    return model


def train_toxicity(labelled: DataFrame, max_sample: int = MAX_SAMPLE) -> SentenceModel:
    """Train on `labelled` (text, label 0 or 1; other labels are left out).

    The fit takes a bounded sample: `max_sample` documents or little more, chosen by a hash of the text. Equal
    texts with equal labels teach once, however many they are.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).filter("label in (0, 1)")
    n = rows.count()
    kept = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1, max_sample / max(n, 1)))).distinct()

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batches):
            s = sentences(texts)
            bounds = np.r_[s.first_feature, len(s.feature)]
            lengths = np.diff(bounds).astype(np.int32)
            out = []
            for i, label in enumerate(texts.rows.column("label").to_pylist()):
                a, b = s.first_sentence[i], s.first_sentence[i + 1]
                out.append({"label": label, "feature": s.feature[bounds[a] : bounds[b]].tobytes(), "lengths": lengths[a:b].tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("label", pa.int32()), ("feature", pa.binary()), ("lengths", pa.binary())]))

    found = kept.mapInArrow(bags, "label int, feature binary, lengths binary").toLocalIterator()
    sample = sorted((r.label, bytes(r.feature), bytes(r.lengths)) for r in found)
    return fit_sentence_model([(y, np.frombuffer(f, np.int32), np.frombuffer(n, np.int32)) for y, f, n in sample])


def score_toxicity(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """One row for each row of `docs` (doc_id, text): score, predicted, n_sentences and the offending sentences.

    `offending` lists sentences whose own score reaches `threshold`, with their first character's
    place in the text. Texts that are NULL, empty or without words have no sentence and score 0.
    Repeated rows are scored each for itself; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("score", pa.float64()),
            ("predicted", pa.int32()),
            ("n_sentences", pa.int32()),
            ("offending", pa.list_(pa.struct([("start", pa.int32()), ("sentence", pa.string()), ("score", pa.float64())]))),
        ]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batches):
            s = sentences(texts)
            z = shared.value.sentence_logits(s.feature, s.first_feature)
            total = noisy_or(z, s.first_sentence)
            offending: list[list[dict]] = [[] for _ in range(len(texts))]
            cut = np.log(threshold / (1 - threshold))
            for k in np.flatnonzero(z >= cut):
                doc = int(np.searchsorted(s.first_sentence, k, "right")) - 1
                begin = texts.offsets[doc]
                offending[doc].append(
                    {
                        "start": int(np.count_nonzero((texts.data[begin : s.start[k]] & 0xC0) != 0x80)),
                        "sentence": texts.data[s.start[k] : s.end[k]].tobytes().decode(),
                        "score": float(1 / (1 + np.exp(-z[k]))),
                    }
                )
            columns = [
                texts.rows.column("doc_id"),
                pa.array(total),
                pa.array((total >= threshold).astype(np.int32)),
                pa.array(np.diff(s.first_sentence).astype(np.int32)),
                pa.array(offending, kinds.field("offending").type),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document. A fifth of them, by a checksum of the id, never teaches the model."""
    docs = table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, tables, "labels").select("doc_id", F.col("toxic").alias("label")).filter("label is not null")
    model = train_toxicity(docs.select("doc_id", "text").filter(~held_out).join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_sentences", "offending"
    )
