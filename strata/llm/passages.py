"""Removal of passages that recur anywhere in a corpus, located by phrase automata.

Every window of words is represented by one short phrase in it, the one whose
hash is smallest, so equal windows always have equal phrases.  Phrases found
once cannot lie in a recurring window.  The others are sent to the documents
that hold them, where each batch of documents compiles its own Aho-Corasick
automaton and is streamed through it: an automaton holds what recurs in its
batch, however much recurs in the corpus, and every document is read by one
automaton only.  The windows around the located phrases are then compared over
the whole corpus, and the words of those that start more than once are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import Words, signed, span_hashes, windows, words
from strata.sources.tables import read_table

# Words of the phrase that stands for a window.
PHRASE_WORDS = 8
_LOW = np.uint64((1 << 24) - 1)
_RUNS = "doc_id long, phrase long, span long, start int, windows array<long>"


def _codes(hashes: np.ndarray) -> str:
    """One character for each word: 20 bits of its hash, above the basic plane."""
    return ((hashes >> np.uint64(44)).astype(np.uint32) + np.uint32(0x10000)).tobytes().decode("utf-32-le")


def _picked(phrases: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each window start, the position of the smallest phrase hash among the ``width`` that begin there or later."""
    least = (phrases & ~_LOW) | (np.arange(len(phrases), dtype=np.uint64) & _LOW)
    step, done = least, 1
    while done < width:
        move = min(done, width - done)
        step = np.minimum(step[:-move], step[move:])
        done += move
    place = (step[starts] & _LOW).astype(np.int64)
    return starts + ((place - starts) & int(_LOW))


def _phrases(part: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, phrase hashes by position, window starts, and each window's phrase position."""
    hashes = part.hashes()
    begins = windows(part.first, size)
    if not len(begins):
        return hashes, hashes[:0], begins, begins
    at = np.arange(len(hashes) - PHRASE_WORDS + 1)
    phrases = span_hashes(hashes, at, at + PHRASE_WORDS)
    return hashes, phrases, begins, _picked(phrases, begins, size - PHRASE_WORDS + 1)


def _spread(size: int):
    """One row for each document and phrase that stands for a window in it, with the number of places."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in words(batch.column("text")):
                _, phrases, _, picked = _phrases(part, size)
                used = np.unique(picked)
                rows = np.searchsorted(part.first, used, side="right") - 1 + part.row
                order = np.lexsort((phrases[used], rows))
                rows, keys = rows[order], phrases[used][order]
                new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))[:len(rows)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows[new]]), pa.array(signed(keys[new])), pa.array(np.diff(np.append(new, len(rows))), pa.int32())],
                    names=["doc_id", "phrase", "places"])
    return spread


def _locate(size: int):
    """Stream documents through the automaton of their recurring phrases.

    Gives one row for each run of windows that one located phrase stands for:
    the hashes of the windows and one hash of all the words they cover.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            known = np.unique(batch.column("phrases").flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
            for part in words(batch.column("text")):
                hashes, phrases, begins, picked = _phrases(part, size)
                used = np.unique(picked)
                recurring = used[np.isin(phrases[used], known)]
                if not len(recurring):
                    continue
                text = _codes(hashes)
                automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
                for p in recurring.tolist():
                    automaton.add_word(text[p:p + PHRASE_WORDS])
                automaton.make_automaton()
                found = np.fromiter((end for end, _ in automaton.iter(text)), dtype=np.int64) - PHRASE_WORDS + 1
                inside = np.isin(picked, found)
                begins, picked = begins[inside], picked[inside]
                contents = span_hashes(hashes, begins, begins + size)
                first = np.flatnonzero(np.append(True, picked[1:] != picked[:-1]))
                last = np.append(first[1:], len(begins))
                spans = span_hashes(hashes, begins[first], begins[last - 1] + size)
                lead = (picked - begins)[first].astype(np.uint64)
                rows = np.searchsorted(part.first, begins[first], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows + part.row]), pa.array(signed(phrases[picked[first]])),
                     pa.array(signed(spans ^ lead)), pa.array((begins[first] - part.first[rows]).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(first, len(begins)), pa.int32()), pa.array(signed(contents)))],
                    names=["doc_id", "phrase", "span", "start", "windows"])
    return locate


def _without(size: int):
    """Drop the words covered by the given windows and digest the rest."""
    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch.column("repeated").to_pylist()
            total, removed, digests, texts = [], [], [], []
            for part in words(batch.column("text")):
                for i in range(part.rows):
                    low, high = part.first[i], part.first[i + 1]
                    cover = np.zeros(high - low + 1, dtype=np.int32)
                    for run in repeated[part.row + i] or ():
                        cover[run["start"]] += 1
                        cover[run["start"] + run["n"] + size - 1] -= 1
                    keep = np.flatnonzero(np.cumsum(cover[:-1]) == 0) + low
                    kept = b" ".join([part.data[s:e].tobytes() for s, e in
                                      zip(part.starts[keep].tolist(), part.ends[keep].tolist())])
                    total.append(high - low)
                    removed.append(high - low - len(keep))
                    digests.append(hashlib.sha256(kept).hexdigest())
                    texts.append(kept.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return without


def drop_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of words that also starts elsewhere in ``docs``.

    ``docs`` needs a unique long ``doc_id`` and a string ``text``; other columns
    are ignored.  Words are runs of anything but blanks, tabs and line ends.  All
    copies go, the first one too; a text shorter than a window stays whole, a
    null one has no words.  Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (remaining words joined by one blank) and ``kept_sha256``.

    The plan reads the texts' one exchange by ``doc_id`` twice: to locate the
    phrases and to remove the words; both are left joins, so that it is the same exchange.
    """
    if window_words <= PHRASE_WORDS:
        raise ValueError(f"a window needs more than {PHRASE_WORDS} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    phrases = docs.mapInArrow(_spread(window_words), "doc_id long, phrase long, places int")
    recurring = phrases.groupBy("phrase").agg(F.sum("places").alias("n")).where("n > 1").select("phrase")
    by_doc = (phrases.select("doc_id", "phrase").join(recurring, "phrase", "left_semi")
              .groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases")))
    runs = docs.join(by_doc, "doc_id", "left").select("doc_id", "text", "phrases").mapInArrow(_locate(window_words), _RUNS)

    # Runs with equal words are one row; only the others are compared window by window.
    spans = runs.groupBy("phrase", "span").agg(F.count("*").alias("copies"), F.first("windows").alias("windows"))
    each = spans.select("phrase", "span", "copies", F.posexplode("windows").alias("at", "words"))
    shared = each.groupBy("words").agg(F.sum("copies").alias("n")).where("n > 1").select("words")
    single = (each.where("copies = 1").join(shared, "words", "left_semi")
              .groupBy("phrase", "span").agg(F.collect_list("at").alias("at")))
    whole = each.where("copies > 1 and at = 0").select("phrase", "span", F.array(F.lit(-1)).alias("at"))
    marks = runs.select("doc_id", "phrase", "span", "start", F.size("windows").alias("n")).join(
        whole.union(single), ["phrase", "span"])
    marks = marks.select("doc_id", F.expr(
        "if(at[0] = -1, array(struct(start, n)), transform(at, a -> struct(start + a as start, 1 as n)))").alias("runs"))
    repeated = marks.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("repeated"))
    return docs.join(repeated, "doc_id", "left").select("doc_id", "text", "repeated").mapInArrow(
        _without(window_words), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after removing 35-word passages that recur in the corpus."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")
