"""Toxicity of whole texts by non-negative positive-unlabelled learning.

The classifier is trained from confirmed toxic texts and from unlabelled ones,
of which some are toxic too.  Its risk on clean texts is the risk on unlabelled
texts less the share that the toxic ones among them cause, and never counts
below zero, which keeps it from fitting the confirmed texts by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.languages import held_out
from strata.llm.work import stored
from strata.llm.words import _LOWER, CHUNK_BYTES, chunks, edges, signed, span_hashes, text_buffer
from strata.sources.tables import read_table

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = True
# Bytes of a word's beginning that count as features beside the word itself.
_PREFIXES = (4, 5, 6)


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every word, and of every beginning of a longer word, in lower case."""
    data, offsets = text_buffer(column)
    for low, high in chunks(offsets, CHUNK_BYTES):
        part = _LOWER[data[offsets[low]:offsets[high]]]
        own = offsets[low:high + 1] - offsets[low]
        starts, ends = edges(_ALNUM[part], own)
        rows = np.searchsorted(own, starts, side="right") - 1 + low
        long = [ends - starts > n for n in _PREFIXES]
        begins = np.concatenate([starts, *[starts[x] for x in long]])
        stops = np.concatenate([ends, *[starts[x] + n for x, n in zip(long, _PREFIXES)]])
        yield np.concatenate([rows, *[rows[x] for x in long]]), span_hashes(part, begins, stops)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for rows, hashes in _features(batch.column("text")):
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            new = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])) if len(rows) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([pa.array(signed(hashes[new])), pa.array(toxic[rows[new]])], names=["feature", "toxic"])


def _present(features: np.ndarray, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and feature number of every known feature in each text, once per text."""
    for rows, hashes in _features(column):
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        hit = features[at] == hashes
        pairs = np.unique(rows[hit] * len(features) + at[hit])
        yield pairs // len(features), pairs % len(features)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_non_negative(rows: np.ndarray, found: np.ndarray, toxic: np.ndarray, features: int, prior: float, steps: int = 400,
                     rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the class-prior-corrected, non-negative risk.

    Text ``rows[i]`` has feature ``found[i]``; ``toxic`` marks the confirmed
    texts, the others are unlabelled.
    """
    w, bias = np.zeros(features), 0.0
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    share = np.where(toxic, prior / toxic.sum(), 1 / (~toxic).sum())
    for t in range(1, steps + 1):
        p = _sigmoid(np.bincount(rows, w[found], len(toxic)) + bias)
        # The loss is the probability of the wrong class: bounded, so that sure texts cannot outweigh the rest.
        steep = p * (1 - p) * share
        clean = np.where(toxic, -steep, steep)
        risk = (p * share)[~toxic].sum() - (p * share)[toxic].sum()
        pull = clean - np.where(toxic, steep, 0) if risk >= 0 else -clean
        slope = np.append(np.bincount(found, pull[rows], features) + decay * w, pull.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000, features: int = 2000) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``), where 1 is confirmed toxic.

    About ``sample`` confirmed texts and twice as many of all texts, as unlabelled
    ones, are used, chosen by a hash of ``doc_id``.  The prior is the toxic share
    of the texts with a label.  Features are the ``features`` word beginnings that
    mark confirmed texts most clearly.  Without confirmed texts every score is 0.
    """
    marked = labels.where("toxic is not null").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = marked.agg(F.count("*").alias("marked"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    nothing = ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -30.0)
    if not counts["toxic"]:
        return nothing
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    # About ``sample`` ids, sent to all tasks so that no text is shuffled.
    confirmed = marked.where((F.col("toxic") == 1) & (draw < sample / counts["toxic"])).select("doc_id")
    chosen = stored(docs.join(F.broadcast(confirmed), "doc_id", "left_semi").select("text", F.lit(True).alias("toxic")).union(
        docs.where(draw < 2 * sample / docs.count()).select("text", F.lit(False))), "toxicity_sample")
    sizes = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return nothing
    a, b = F.col("a"), F.col("b")
    even = (a + b) / (sizes[True] + sizes[False])
    gain = a * F.log(a / (even * sizes[True])) + F.when(b > 0, b * F.log(b / (even * sizes[False]))).otherwise(0.0)
    marks = (chosen.mapInArrow(_distinct, "feature long, toxic boolean").groupBy("feature")
             .agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b"))
             .where((a > 1) & (a / sizes[True] > 2 * b / sizes[False])).withColumn("gain", gain).where("gain > 5")
             .orderBy(F.desc("gain"), "feature").limit(features).select("feature").toArrow())
    known = np.sort(marks.column("feature").to_numpy().view(np.uint64))
    if not len(known):
        return nothing

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for rows, found in _present(known, batch.column("text")):
                for r, f in zip(rows.tolist(), found.tolist()):
                    held[r].append(f)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(held, pa.list_(pa.int32()))], names=["toxic", "held"])

    rows = chosen.mapInArrow(present, "toxic boolean, held array<int>").toArrow()
    held = rows.column("held").combine_chunks()
    weights, bias = fit_non_negative(
        held.value_parent_indices().to_numpy(), held.flatten().to_numpy(),
        np.array(rows.column("toxic").to_pylist(), dtype=bool), len(known), counts["toxic"] / counts["marked"])
    return ToxicityModel(known, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text, read whole; null and empty texts score as texts without a mark."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            total = np.full(batch.num_rows, m.bias)
            for rows, found in _present(m.features, batch.column("text")):
                np.add.at(total, rows, m.weights[found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_sigmoid(total))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of ``docs``, learnt from the ``labels`` of those that are not held out."""
    return score_toxicity(docs, train_toxicity(docs.where(~held_out()).select("doc_id", "text"), labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scores = scored_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
