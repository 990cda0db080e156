"""Near copies of documents: circulant MinHash, banding and exact Jaccard confirmation.

A document's set holds its distinct runs of words.  Two fixed permutations of
the 32-bit numbers give every signature coordinate: the first scatters the
set, the second is applied after a shift by the coordinate's number, and the
smallest value counts.  Documents that agree in a whole band of coordinates
are compared on their full sets.

Equal sets are one class, compared once.  Within a band, every class is first
compared with one member only, so that a large group of copies yields one pair
per member.  Then members that are still in different groups are compared with
each other, which finds the links that the first comparison cannot show: the
likely links first, since every link found saves the comparisons within its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.work import components, stored, with_ids
from strata.llm.words import mix, signed, span_hashes, windows, words
from strata.sources.tables import read_table

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _permute(x: np.ndarray, odd: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = x * np.uint32(odd)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x2C1B3C6D)
    x ^= x >> np.uint32(13)
    return x


def signatures(sets: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates for each non-empty run ``sets[first[i]:first[i + 1]]``."""
    scattered = _permute((sets >> np.uint64(32)).astype(np.uint32), 0x9E3779B1)
    out = np.empty((size, len(first) - 1), dtype=np.uint32)
    for k in range(size):
        out[k] = np.minimum.reduceat(_permute(scattered + np.uint32(k), 0x85EBCA6B), first[:-1])
    return out


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct hashes of the runs of ``size`` words of each text.

    A text with fewer words gives its whole sequence, one without words nothing.
    """
    for part in words(column, lower=True):
        hashes = part.hashes()
        counts = np.diff(part.first)
        begins = windows(part.first, size)
        runs = span_hashes(hashes, begins, begins + size)
        short = span_hashes(hashes, part.first[:-1], part.first[1:])
        at = np.searchsorted(begins, part.first)
        for i in range(part.rows):
            if counts[i] >= size:
                own = np.sort(runs[at[i]:at[i + 1]])
                yield part.row + i, own[np.append(True, own[1:] != own[:-1])]
            else:
                yield part.row + i, short[i:i + 1] if counts[i] else short[:0]


def _sketches(size: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pending, held = batch.column("doc_id"), [], 0
            for row, own in shingle_sets(batch.column("text"), size):
                pending.append((row, own))
                held += len(own)
                if held > 1 << 17:
                    yield _sketched(ids, pending, bands, rows)
                    pending, held = [], 0
            if pending:
                yield _sketched(ids, pending, bands, rows)
    return sketch


def _sketched(ids: pa.Array, pending: list, bands: int, rows: int) -> pa.RecordBatch:
    counts = np.array([len(own) for _, own in pending])
    full = np.flatnonzero(counts)
    keys = np.zeros((len(pending), bands), dtype=np.uint64)
    sums = np.zeros((2, len(pending)), dtype=np.uint64)
    if len(full):
        sets = np.concatenate([own for _, own in pending])
        first = np.append(0, np.cumsum(counts[full]))
        signature = signatures(sets, first, bands * rows).astype(np.uint64)
        for b in range(bands):
            key = np.full(len(full), b, dtype=np.uint64)
            for line in signature[b * rows:(b + 1) * rows]:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + line)
            keys[full, b] = key
        sums[0, full] = np.add.reduceat(mix(sets), first[:-1])
        sums[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), first[:-1])
    offsets = np.append(0, np.cumsum(np.where(counts > 0, bands, 0)))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array([row for row, _ in pending])).cast(pa.int64()), pa.array(counts, pa.int64()),
         pa.array(signed(sums[0])), pa.array(signed(sums[1])),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed(keys[full].ravel())))],
        names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


# Bits of the sketch that orders and rules out pairs within a band, as 64-bit numbers.
_WORDS = 16
# Differing bits of likely links and of all links, in standard deviations over what the least similar links expect.
_LIKELY, _ALL = 1.0, 4.5


def _most_differing(percent: int, deviations: float) -> int:
    bits, odds = 64 * _WORDS, (1 - percent / 100) / 2
    return int(bits * odds + deviations * (bits * odds * (1 - odds)) ** 0.5)


def _bits(size: int):
    """One bit of each of many coordinates: the more similar two sets are, the fewer bits differ."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, own in shingle_sets(batch.column("text"), size):
                if len(own):
                    low = signatures(own, np.array([0, len(own)]), 64 * _WORDS)[:, 0] & 1
                    rows.append(row)
                    found.append(np.packbits(low.astype(np.uint8)).view(np.int64))
            values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * _WORDS, pa.int32()), values)], names=["a", "bits"])
    return bits


def _confirm(size: int, percent: int):
    """Keep the pairs whose full sets have ``percent`` of their union in common."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = shingle_sets(batch.column("text_a"), size)
            right = shingle_sets(batch.column("text_b"), size)
            linked = np.zeros(batch.num_rows, dtype=bool)
            for (row, a), (_, b) in zip(left, right):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked[row] = both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return confirm


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids that are similar on their full texts."""
    pairs = stored(pairs.distinct(), "near_copy_pairs")
    ids = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "near_copy_ids")
    texts = with_ids(docs.select("doc_id", "text"), ids, "doc_id")
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return stored(both.mapInArrow(_confirm(size, percent), "a long, b long"), "near_copy_links")


def _split_bands(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands that hold more than one group, each with its ``component``."""
    placed = (shared.select("band", "a", "n_a").join(groups.withColumnRenamed("id", "a"), "a", "left")
              .withColumn("component", F.coalesce("component", "a")))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(placed.join(split.select("band"), "band", "left_semi"), "near_copy_split")


def _across(placed: DataFrame, sketched: DataFrame, near: Column, above: int, most: int) -> DataFrame:
    """Pairs of different groups in one band whose sketches differ in more than ``above`` and up to ``most`` bits.

    Each pair comes once, from the smallest band that it shares.
    """
    one = placed.join(sketched, "a").select("band", "a", "n_a", "component", "bands", *[F.col("bits")[i].alias(f"x{i}") for i in range(_WORDS)])
    two = one.select("band", F.col("a").alias("b"), F.col("n_a").alias("n_b"), F.col("component").alias("other"),
                     F.col("bands").alias("other_bands"), *[F.col(f"x{i}").alias(f"y{i}") for i in range(_WORDS)])
    differing = F.expr(" + ".join(f"bit_count(x{i} ^ y{i})" for i in range(_WORDS)))
    return (one.join(two, "band").where("a > b and component <> other").where(near).where(differing.between(above + 1, most))
            .where("band = array_min(array_intersect(bands, other_bands))").select("a", "b"))


def near_copy_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                     bands: int = 24, rows: int = 5) -> DataFrame:
    """Group documents linked by near-equal sets of ``shingle_words``-word runs.

    ``docs`` needs a unique long ``doc_id`` and a string ``text``; other columns
    are ignored.  Two documents are linked when the common part of their sets is
    at least ``percent`` of the union; groups are connected over links.  Returns
    one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id of its group) and ``kept`` (it is that id).
    Null, empty and blank texts have no set and stay alone.

    With 24 bands of 5 coordinates a pair that is just 80 % similar shares no
    band in 7 of 100,000 cases, one that is 85 % similar in 2 of a million.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches(shingle_words, bands, rows), _SKETCH), "near_copy_sketches")
    same = ["n_shingles", "set_a", "set_b"]
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = full.select("doc_id", *same).join(classes, same).select("doc_id", "first_id")
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    banded = stored(full.join(firsts, "doc_id", "left_semi")
                    .select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")), "near_copy_bands")

    # Bands take turns in what makes a member the first, so that a large group is compared with several members.
    order = F.xxhash64("doc_id", F.pmod("band", F.lit(4))).alias("order")
    leaders = (banded.groupBy("band").agg(F.min(F.struct(order, "doc_id", "n")).alias("first"), F.count("*").alias("size"))
               .where("size > 1").select("band", F.col("first.doc_id").alias("b"), F.col("first.n").alias("n_b")))
    near = F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    shared = stored(banded.join(leaders, "band").select("band", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "b", "n_b"),
                    "near_copy_shared")
    to_first = shared.where("a <> b").where(near).select("a", "b")
    links = _linked(to_first, docs, shingle_words, percent)

    placed = _split_bands(shared, components(links))
    ids = stored(placed.select(F.col("a").alias("doc_id")).distinct(), "near_copy_split_ids")
    sketched = stored(with_ids(docs, ids, "doc_id").mapInArrow(_bits(shingle_words), "a long, bits array<long>")
                      .join(sketches.select(F.col("doc_id").alias("a"), "bands"), "a"), "near_copy_bits")
    above = -1
    for deviations in (_LIKELY, _ALL):
        most = _most_differing(percent, deviations)
        across = _across(placed, sketched, near, above, most).join(to_first.distinct(), ["a", "b"], "left_anti")
        links = links.union(_linked(across, docs, shingle_words, percent))
        if deviations < _ALL:
            placed, above = _split_bands(shared, components(links)), most

    within = members.where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = components(links.union(within)).withColumnRenamed("id", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents, on sets of four-word runs."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), shingle_words=4)
