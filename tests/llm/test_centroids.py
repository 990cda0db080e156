"""Exact k-means against a plain version in whole numbers, on vectors made up here."""

import itertools
import math
import random
from hashlib import sha256

import numpy as np
import pytest

from strata.llm.centroids import candidates, cluster_vectors, hilbert_keys, nearest

VECTORS = "vec_id long, embedding array<double>, cluster string, point int"


def _plain(rows, clusters, rounds, dimensions):
    kept = [(i, tuple(math.floor(256 * x) for x in v)) for i, v, *_ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for k, vs in groups.items():
            centroids[k] = tuple(sum(c) // len(vs) for c in zip(*vs))
    return sorted((i, *near(v)[::-1]) for i, v in kept), [list(c) for c in centroids]


@pytest.mark.parametrize("n, size", [(400, 1.0), (400, 3e5), (3, 1.0), (0, 1.0)])
def test_clusters_match_plain_kmeans(spark, n, size):
    rng = random.Random(n)
    middles = [[rng.uniform(-size, size) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, size / 9) for x in rng.choice(middles)], "clash", 1) for i in range(n)]
    rows += [(1000 + i, middles[0], "copy", 1) for i in range(n // 3)] + rows[:n // 9]
    rows += [(2000, None, None, None), (2001, [], None, None), (2002, [1.0] * 7, None, None), (2003, [1.0] * 7 + [None], None, None),
             (2004, [1.0] * 7 + [math.nan], None, None), (2005, [math.inf] + [1.0] * 7, None, None)]
    members, centroids = cluster_vectors(spark.createDataFrame(rows, VECTORS), clusters=7, rounds=3, dimensions=8)
    assert (sorted(map(tuple, members.collect())), centroids) == _plain(rows, 7, 3, 8)


def test_curve_visits_neighbours():
    """Consecutive places of a Hilbert curve differ by one in one component."""
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        order = sorted(zip(map(bytes, hilbert_keys(cells, bits)), cells.tolist()))
        assert len({k for k, _ in order}) == len(cells)
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in itertools.pairwise(order))


def test_boxes_never_rule_out_the_nearest():
    rng = np.random.default_rng(1)
    for _ in range(200):
        points, centroids = rng.integers(-40, 40, 5) + rng.integers(-9, 9, (20, 5)), rng.integers(-50, 50, (12, 5))
        chosen = candidates(points.min(axis=0), points.max(axis=0), centroids)
        best, distance = nearest(points, centroids)
        some, same = nearest(points, centroids[chosen])
        assert (chosen[some] == best).all() and (same == distance).all()
