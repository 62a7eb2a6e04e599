"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, each rotated by its place in the trigram. A text's vector is the sum over its
trigrams, a language's prototype the sum over its training texts, and a text belongs to the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.store import saved, table
from flowcube.llm.textbytes import chunks

DIMENSIONS = 1024
ALPHABET = 4096
MAX_SAMPLE = 3_000
UNKNOWN = "und"

_LETTERS = np.random.default_rng(2024).choice(np.array([-1, 1], np.int8), (ALPHABET, DIMENSIONS))
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
_BLANK = 0


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters as numbers below ALPHABET, with one blank before, between and after words.

    Letters far apart in Unicode may share a number, and so a vector.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_IS_LETTER[points], points % (ALPHABET - 1) + 1, _BLANK)
    codes = np.concatenate([[_BLANK], codes, [_BLANK]])
    return codes[(codes != _BLANK) | np.r_[True, codes[:-1] != _BLANK]]


def text_vectors(texts: list[str]) -> np.ndarray:
    """The bundled trigram vectors of each text; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    codes = [letter_codes(t) for t in texts]
    joined = np.concatenate(codes) if codes else np.zeros(0, int)
    symbols, dense = np.unique(joined, return_inverse=True)
    if len(joined) < 3:
        return out
    n = len(symbols)
    keys = (dense[:-2] * n + dense[1:-1]) * n + dense[2:]
    ends = np.cumsum([len(c) for c in codes])
    doc = np.repeat(np.arange(len(texts)), [len(c) for c in codes])[:-2]
    whole = np.ones(len(keys), bool)
    for back in (1, 2):
        whole[(ends[:-1] - back)[(ends[:-1] - back) < len(keys)]] = False
    keys, doc = keys[whole], doc[whole]
    grams, column = np.unique(keys, return_inverse=True)
    for low in range(0, len(grams), 4096):
        part = grams[low : low + 4096]
        a, b, c = (symbols[x] for x in (part // (n * n), part // n % n, part % n))
        bound = np.roll(_LETTERS[a], 2, axis=1) * np.roll(_LETTERS[b], 1, axis=1) * _LETTERS[c]
        own = (column >= low) & (column < low + len(part))
        counts = np.bincount(doc[own] * len(part) + column[own] - low, minlength=len(texts) * len(part))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
    for texts in chunks(batches):
        values = [t or "" for t in texts.rows.column("text").to_pylist()]
        yield texts.rows, values, text_vectors(values)


def train_prototypes(labelled: DataFrame, max_sample: int = MAX_SAMPLE) -> dict[str, np.ndarray]:
    """A prototype for each language of `labelled` (text, lang); rows without a language are left out.

    Each language learns from a bounded sample: `max_sample` texts or little more, chosen by a hash of the
    text, or all where there are fewer. Equal texts teach a language once.
    """
    rows = labelled.select("text", "lang").filter("lang is not null and text is not null")
    # Saved, so that Spark knows it is small and doesn't deal out the texts by language.
    share = saved(rows.groupBy("lang").agg((F.lit(max_sample * 1e6) / F.count("*")).alias("share")), "language-shares")
    chosen = rows.join(share, "lang").filter(F.pmod(F.xxhash64("text", F.lit(5)), F.lit(1_000_000)) < F.col("share"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch, _, vectors in _vectors(batches):
            for lang, vector in zip(batch.column("lang").to_pylist(), _unit(vectors), strict=True):
                total[lang] = total.get(lang, 0) + vector
        if total:
            yield pa.RecordBatch.from_pydict(
                {"lang": list(total), "vector": [v.astype(float) for v in total.values()]},
                pa.schema([("lang", pa.string()), ("vector", pa.list_(pa.float64()))]),
            )

    def added(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": [key[0]], "vector": [np.sum(np.stack(frame["vector"]), axis=0)]})

    kind = "lang string, vector array<double>"
    found = chosen.select("text", "lang").distinct().mapInArrow(sums, kind).groupBy("lang").applyInPandas(added, kind).collect()
    return {r.lang: np.array(r.vector) for r in found if np.any(r.vector)}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (the cosine, 0 at least) for each row of `docs` (doc_id, text).

    Texts that are NULL or hold no letter, and all texts if there are no prototypes, are `und`
    with score 0. Equal cosines go to the first language by name. Repeated rows are judged each
    for itself; further columns are ignored.
    """
    names = sorted(prototypes)
    shared = docs.sparkSession.sparkContext.broadcast(_unit(np.array([prototypes[n] for n in names]).reshape(-1, DIMENSIONS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, vectors in _vectors(batches):
            known = vectors.any(axis=1) & bool(names)
            cosine = _unit(vectors) @ shared.value.T if names else np.zeros((len(vectors), 1))
            best = cosine.argmax(axis=1)
            score = np.where(known, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0.0)
            lang = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document. A quarter of them, by a checksum of the id, never teaches a profile."""
    docs = table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs, train_prototypes(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
