"""Exact k-means over integer vectors, with zone maps of blocks along a space-filling curve.

Vectors are ordered along a Hilbert curve and cut into blocks of neighbours,
each with the smallest and largest value of every component.  The distances
between such a box and the centroids bound those of all vectors in it: only a
centroid whose smallest possible distance is within every other's largest
possible one can be the nearest of any of them.  These candidates are compared
exactly.  All arithmetic is on integers, so results do not depend on how the
vectors are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.work import stored
from strata.sources.tables import read_table

# Vectors in a block, and bits of each component that order them.
_BLOCK_ROWS = 256
_ORDER_BITS = 4
_BLOCKS = "vec_ids array<long>, points binary, low binary, high binary"


def _limit(dimensions: int) -> int:
    """Largest component whose squared distances fit a long."""
    return isqrt((1 << 61) // dimensions)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``points`` (components below ``2 ** bits``) on a Hilbert curve, as rows of bytes.

    From the highest bit down, each component that lies in the upper half of its
    range mirrors the first one, and otherwise changes places with it; what
    remains is the Gray code of the place.
    """
    x = points.T.astype(np.int32).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit) & 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    gray = np.stack([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)], axis=0).reshape(-1, points.shape[0])
    return np.packbits(np.bitwise_xor.accumulate(gray, axis=0).astype(np.uint8).T, axis=1)


def _integers(dimensions: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scaled and floored components of the usable vectors, with the least and the greatest of each."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = _limit(dimensions)
        for batch in batches:
            vectors = batch.column("vector").cast(pa.large_list(pa.float64()))
            rows = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimensions)
            values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            finite = np.isfinite(values).all(axis=1)
            points = np.clip(np.floor(values[finite] * scale), -limit, limit).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows[finite])), _binary(points),
                pa.array(points.min(axis=1) if len(points) else [], pa.int32()),
                pa.array(points.max(axis=1) if len(points) else [], pa.int32())], ["vec_id", "point", "low", "high"])
    return convert


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in np.ascontiguousarray(rows)], pa.binary())


def _whole(data: bytes, dimensions: int) -> np.ndarray:
    """Stored points (4 bytes a component) as rows of longs."""
    return np.frombuffer(data, dtype=np.int32).astype(np.int64).reshape(-1, dimensions)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return _whole(b"".join(column.to_pylist()), dimensions)


def _with_keys(dimensions: int, low: int, high: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the place on the curve through the box from ``low`` to ``high``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch.column("point"), dimensions) - low) / (high - low + 1) * (1 << _ORDER_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("point"), _binary(hilbert_keys(cells, _ORDER_BITS))],
                                             ["vec_id", "point", "place"])
    return add


def _blocks(dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Consecutive vectors as blocks with the box that holds them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("point"), dimensions).astype(np.int32)
            starts = range(0, len(points), _BLOCK_ROWS)
            parts = [points[i:i + _BLOCK_ROWS] for i in starts]
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column("vec_id")[i:i + _BLOCK_ROWS].to_pylist() for i in starts], pa.list_(pa.int64())),
                pa.array([p.tobytes() for p in parts], pa.binary()), pa.array([p.min(axis=0).tobytes() for p in parts], pa.binary()),
                pa.array([p.max(axis=0).tobytes() for p in parts], pa.binary())], ["vec_ids", "points", "low", "high"])
    return cut


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box, in ascending order."""
    near = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
    far = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(axis=1)
    return np.flatnonzero(near <= far.min())


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number of the nearest centroid (the first of equally near ones) and its squared distance, exactly."""
    largest = int(max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)))
    if 4 * points.shape[1] * largest ** 2 < 1 << 53:
        x, c = points.astype(np.float64), centroids.astype(np.float64)  # whole numbers below 2 ** 53 are exact
        distances = ((x ** 2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c ** 2).sum(axis=1)).astype(np.int64)
    else:
        distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(points)), best]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Scalar, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, points, cluster numbers and distances, block by block."""
    for ids, points, low, high in zip(*(batch.column(c) for c in ("vec_ids", "points", "low", "high"))):
        points, low, high = (_whole(b.as_py(), centroids.shape[1]) for b in (points, low, high))
        chosen = candidates(low, high, centroids)
        best, distances = nearest(points, centroids[chosen])
        yield ids, points, chosen[best], distances


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each cluster the number and the componentwise sum of a task's vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for _, points, clusters, _ in _assigned(batch, centroids):
                counts += np.bincount(clusters, minlength=len(centroids))
                for k in np.unique(clusters):
                    sums[k] += points[clusters == k].sum(axis=0)
        rows = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), pa.array(counts[rows]),
                                          pa.array(list(sums[rows]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return add


def _members(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cluster and distance of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, clusters, distances in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(clusters.astype(np.int32)), pa.array(distances)],
                                                 ["vec_id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: int = 2, column: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` of k-means.

    ``vectors`` needs ``vec_id`` and ``column``, an array of numbers.  Vectors that
    are null, have other than ``dimensions`` components, or hold null or non-finite
    ones are left out.  Components become ``floor(scale * x)``; beyond the size whose
    squared distances fit a long they count as that size.  The first centroids are
    the vectors with the smallest SHA-256 of ``seed:vec_id``; repeated rows count each.
    Returns ``vec_id``, ``cluster`` and ``distance`` (squared) for every vector kept,
    and the centroids, fewer than ``clusters`` if there are fewer vectors.
    """
    kept = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("vector"))
                  .mapInArrow(_integers(dimensions, scale), "vec_id long, point binary, low int, high int"), "cluster_points")
    bounds = kept.agg(F.min("low").alias("low"), F.max("high").alias("high")).first()
    first = kept.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256), "point").limit(clusters)
    centroids = _whole(b"".join(r.point for r in first.select("point").collect()), dimensions)
    if not len(centroids):
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []

    # Equal vectors share their place; the id's hash lets a large group of them fill several tasks.
    order = ["place", F.xxhash64("vec_id")]
    blocks = stored(kept.select("vec_id", "point").mapInArrow(_with_keys(dimensions, bounds["low"], bounds["high"]),
                                                              "vec_id long, point binary, place binary")
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_blocks(dimensions), _BLOCKS), "cluster_blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions)]).alias("sums"))
        centroids = centroids.copy()
        for r in sums.collect():  # one row per centroid
            centroids[r["cluster"]] = [s // r["n"] for s in r["sums"]]
    return blocks.mapInArrow(_members(centroids), "vec_id long, cluster int, distance long"), centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of the cluster and of all, and a digest of its centroid."""
    members, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    members = stored(members, "cluster_members")
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [(k, inertia[k], sum(inertia.values()), sha256(",".join(map(str, c)).encode()).hexdigest())
               for k, c in enumerate(centroids) if k in inertia]
    return members.join(F.broadcast(spark.createDataFrame(
        digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
