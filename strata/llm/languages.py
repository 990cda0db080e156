"""Language of whole texts by error-correcting output codes over byte n-grams.

Every known language has a codeword.  One linear classifier for each bit tells
from the frequencies of hashed byte pairs and triples which half of the
languages a text belongs to; the codeword with the least loss over all bits,
each weighted by its classifier's reliability, names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import chunks, text_buffer
from strata.sources.tables import read_table

_BUCKETS = 1 << 12
_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the byte pair and of the byte triple that begins at each byte (the last ones wrap around)."""
    a = _FOLD[data]
    b, c = np.roll(a, -1), np.roll(a, -2)
    pair = ((a * np.uint32(257) + b) * np.uint32(0x9E3779B1)) >> np.uint32(20)
    triple = (((a * np.uint32(257) + b) * np.uint32(257) + c) * np.uint32(0x85EBCA6B)) >> np.uint32(20)
    return pair.astype(np.int64), triple.astype(np.int64) + _BUCKETS


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        rows = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            counts = np.zeros(2 * _BUCKETS, dtype=np.float32)
            for low in range(int(a), int(b), 1 << 20):
                for grams in _grams(data[low:min(int(b), low + (1 << 20))]):
                    counts += np.bincount(grams, minlength=2 * _BUCKETS)
            rows.append((counts / max(1, b - a)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "grams"])


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes: every way to halve few classes, else random halves."""
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        return np.array([[1 if (k >> i) & 1 else -1 for k in range(1, 1 << (n - 1))] for i in range(n)], dtype=float)
    rng, bits = np.random.default_rng(seed), 12 * int(np.ceil(np.log2(n)))
    trials = [np.stack([rng.permutation(np.where(np.arange(n) % 2, 1.0, -1.0)) for _ in range(bits)], axis=1) for _ in range(50)]
    return max(trials, key=lambda c: min((c[i] != c[j]).sum() for i in range(n) for j in range(i)))


def train_languages(docs: DataFrame, sample: int = 2000, steps: int = 150) -> LanguageModel:
    """Fit the bit classifiers on about ``sample`` rows with a known ``lang``, evenly over the languages.

    Rows are chosen by a hash of ``doc_id``.  Rows without a language are ignored;
    without any language the model is empty.
    """
    known = docs.where("lang is not null")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((2 * _BUCKETS, 0)), np.zeros(0), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, sample / len(languages) / counts[k])])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    rows = chosen.select("lang", "text").mapInArrow(_frequencies, "lang string, grams binary").toArrow()
    x = np.frombuffer(b"".join(rows.column("grams").to_pylist()), dtype=np.float32).reshape(-1, 2 * _BUCKETS)
    x = np.sqrt(x)
    truth = np.array([languages.index(v) for v in rows.column("lang").to_pylist()], dtype=int)
    codes = codewords(len(languages))
    y = codes[truth].astype(np.float32)
    weights, bias = np.zeros((x.shape[1], codes.shape[1]), dtype=np.float32), np.zeros(codes.shape[1], dtype=np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps if len(x) else 0):
        slope = -y / (1 + np.exp(np.clip(y * (x @ weights + bias), -30, 30))) / np.float32(len(x))
        speed = np.float32(0.9) * speed - np.float32(4) * (x.T @ slope)
        weights, bias = weights + speed, bias - slope.sum(axis=0)
    right = ((x @ weights + bias) * y > 0).mean(axis=0) if len(x) else np.ones(codes.shape[1])
    return LanguageModel(languages, codes, weights, bias, np.clip(2 * right - 1, 0.05, 1))


def _predict(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the best language, its probability and that of the runner-up, for each text."""
    data, offsets = text_buffer(column)
    margins = np.tile(model.bias.astype(np.float64), (len(column), 1))
    for low, high in chunks(offsets, 1 << 18):
        for row in range(low, high):
            a, b = int(offsets[row]), int(offsets[row + 1])
            counts = np.zeros(2 * _BUCKETS)
            for start in range(a, b, 1 << 20):
                for grams in _grams(data[start:min(b, start + (1 << 20))]):
                    counts += np.bincount(grams, minlength=2 * _BUCKETS)
            margins[row] += np.sqrt(counts / max(1, b - a)) @ model.weights
    loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * model.codes[None], -30, 30))) @ model.trust
    odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
    odds /= odds.sum(axis=1, keepdims=True)
    order = np.argsort(-odds, axis=1, kind="stable")
    rows = np.arange(len(odds))
    second = odds[rows, order[:, 1]] if odds.shape[1] > 1 else np.zeros(len(odds))
    return order[:, 0], odds[rows, order[:, 0]], second


def predict_languages(docs: DataFrame, model: LanguageModel, margin: float = 0.2) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every text, read whole.

    A text is ambiguous if the next language comes within ``margin``.  Null
    texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            known = np.array([bool(t.is_valid and _LETTER.search(t.as_py())) for t in text], dtype=bool)
            if shared.value.languages and len(text):
                best, score, second = _predict(shared.value, text)
                names = np.where(known, np.array(shared.value.languages, dtype=object)[best], "und")
            else:
                score = second = np.zeros(len(text))
                names = np.full(len(text), "und", dtype=object)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)),
                 pa.array(known & (score - second < margin))], names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out():
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
