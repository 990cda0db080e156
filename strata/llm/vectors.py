"""Near copies among embedding vectors: navigable small-world graphs per shard, audited and verified.

Vectors of one label are dealt into shards of bounded size, each indexed by a
hierarchical navigable small-world graph.  Every vector is searched in every
shard of its label.  A search begins at the most similar vectors that the graph
leads to and spreads over all that are almost similar enough.  The number of
first vectors and how far "almost" reaches grow until queries that are known to
have links find all of them.  Links are verified in double precision and
united into components.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.work import components, stored
from strata.sources.tables import read_table

# How hard a search tries: vectors that it starts from, and how much less similar ones it may pass.
_EFFORTS = ((24, 0.05), (48, 0.2), (96, 0.5), (192, 1.0))
_PLANTED = 64


class Graph:
    """A hierarchical navigable small-world graph over the rows of ``unit`` (vectors of length 1)."""

    def __init__(self, unit: np.ndarray, links: int = 12, beam: int = 32, seed: int = 1):
        self.unit, self.links = unit, links
        self.near = np.full((len(unit), 2 * links), -1, dtype=np.int32)
        self.upper: list[dict[int, np.ndarray]] = []
        self.entry = -1
        random = np.random.default_rng(seed)
        heights = random.exponential(1 / np.log(links), len(unit)).astype(int)
        # In random order every crowd has early members, and later ones find them instead of founding an island.
        for node in random.permutation(len(unit)).tolist():
            self._insert(node, int(heights[node]), beam)

    def _neighbours(self, node: int, layer: int) -> np.ndarray:
        own = self.near[node] if layer == 0 else self.upper[layer - 1][node]
        return own[own >= 0]

    def search(self, query: np.ndarray, start: int, beam: int, layer: int) -> list[tuple[float, int]]:
        """Up to ``beam`` similar nodes of a layer, most similar first."""
        first = float(self.unit[start] @ query)
        seen, ahead, best = {start}, [(-first, start)], [(first, start)]
        while ahead:
            near, node = heapq.heappop(ahead)
            if -near < best[0][0] and len(best) >= beam:
                break
            fresh = [n for n in self._neighbours(node, layer).tolist() if n not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, n in zip((self.unit[fresh] @ query).tolist(), fresh):
                if len(best) < beam:
                    heapq.heappush(best, (s, n))
                    heapq.heappush(ahead, (-s, n))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, n))
                    heapq.heappush(ahead, (-s, n))
        return sorted(best, reverse=True)

    def descend(self, query: np.ndarray, layer: int = 0) -> int:
        """The most similar node that a greedy walk from the top reaches above ``layer``."""
        node = self.entry
        for up in range(len(self.upper), layer, -1):
            node = self.search(query, node, 1, up)[0][1]
        return node

    def _choose(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours in different directions first, then the most similar of the others."""
        if len(found) <= most:
            return [n for _, n in found]
        nodes = [n for _, n in found]
        between = self.unit[nodes] @ self.unit[nodes].T
        chosen, spare = [], []
        for i, (s, _) in enumerate(found):
            (spare if chosen and between[i, chosen].max() > s else chosen).append(i)
            if len(chosen) == most:
                break
        return [nodes[i] for i in (chosen + spare)[:most]]

    def _set(self, node: int, layer: int, others: list[int]) -> None:
        own = self.near[node] if layer == 0 else self.upper[layer - 1].setdefault(node, np.full(self.links, -1, dtype=np.int32))
        own[:] = -1
        own[:len(others)] = others

    def _insert(self, node: int, height: int, beam: int) -> None:
        query = self.unit[node]
        if self.entry < 0:
            self.entry = node
        else:
            at = self.descend(query, min(height, len(self.upper)))
            for layer in range(min(height, len(self.upper)), -1, -1):
                found = self.search(query, at, beam, layer)
                at = found[0][1]
                chosen = self._choose(found, self.links)
                self._set(node, layer, chosen)
                most = 2 * self.links if layer == 0 else self.links
                for other in chosen:
                    theirs = self._neighbours(other, layer)
                    if len(theirs) < most:
                        (self.near[other] if layer == 0 else self.upper[layer - 1][other])[len(theirs)] = node
                    else:
                        all_ = np.append(theirs, node)
                        scores = self.unit[all_] @ self.unit[other]
                        order = np.argsort(-scores)
                        self._set(other, layer, self._choose(list(zip(scores[order].tolist(), all_[order].tolist())), most))
        while len(self.upper) < height:
            self.upper.append({node: np.full(self.links, -1, dtype=np.int32)})
            self.entry = node

    def within(self, query: np.ndarray, starts: list[int], least: float, width: float) -> np.ndarray:
        """Nodes at similarity ``least`` or more, reached over nodes at most ``width`` less similar."""
        seen = np.unique(starts)
        edge, kept = seen, []
        while len(edge):
            scores = self.unit[edge] @ query
            kept.append(edge[scores >= least])
            around = np.unique(self.near[edge[scores >= least - width]])
            edge = np.setdiff1d(around[around >= 0], seen, assume_unique=True)
            seen = np.union1d(seen, edge)
        return np.concatenate(kept)


def near_copies_of(unit: np.ndarray, cosine: float, seed: int = 1) -> np.ndarray:
    """For each row a vector of length 1 at the given cosine to it, in a random direction."""
    aside = np.random.default_rng(seed).normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    return cosine * unit + np.sqrt(1 - cosine ** 2) * np.divide(aside, length, out=np.zeros_like(aside), where=length > 0)


def find_links(graph: Graph, queries: np.ndarray, least: float, own: bool, audits: int = 1024) -> list[np.ndarray]:
    """For every query, the graph's nodes at cosine ``least`` or more; ``own`` if the queries are its nodes.

    Up to ``audits`` evenly chosen queries are compared in full, as are near
    copies planted beside some nodes, since real links can be rare.  Those that
    have links audit the search: it tries harder until they find every link, and
    if the hardest search still misses one, all queries are compared in full.
    """
    even = lambda n, most: np.unique(np.linspace(0, n - 1, min(most, n)).astype(int))
    sample = even(len(queries), audits)
    planted = near_copies_of(graph.unit[even(len(graph.unit), _PLANTED)], (1 + least) / 2)
    known = [(queries[i], int(i) if own else None) for i in sample] + [(q, None) for q in planted]
    links = [(graph.unit @ q >= least).sum() for q, _ in known]
    known = [(q, i, n) for (q, i), n in zip(known, links) if n > (i is not None)]

    def search(query: np.ndarray, node: int | None, beam: int, width: float) -> np.ndarray:
        start = graph.descend(query) if node is None else node
        return graph.within(query, [n for _, n in graph.search(query, start, beam, 0)], least, width)

    for beam, width in _EFFORTS:
        if all(len(search(q, i, beam, width)) == n for q, i, n in known):
            return [search(q, i if own else None, beam, width) for i, q in enumerate(queries)]
    return [np.flatnonzero(graph.unit @ q >= least) for q in queries]


def _index(group: pa.Table) -> pa.Table:
    vectors = np.array(group.column("vector").to_pylist(), dtype=np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    held = (group.column("id").to_numpy(), group.column("copies").to_numpy(), Graph(unit))
    return pa.table({"label": group.column("label")[:1], "size": group.column("size")[:1], "shard": group.column("shard")[:1],
                     "graph": pa.array([pickle.dumps(held)], pa.binary())})


def _compare(least: float):
    """Counts of links and one link to each linked local group, for two shards or one with itself."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other, same in zip(batch.column("graph"), batch.column("other"), batch.column("same")):
                ids, copies, graph = pickle.loads(one.as_py())
                same = same.as_py()
                their_ids, their_copies, theirs = (ids, copies, graph) if same else pickle.loads(other.as_py())
                counts, back = np.zeros(len(their_ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
                links_a, links_b = [], []
                for i, found in enumerate(find_links(graph, theirs.unit, least, same)):
                    found = found[found != i] if same else found
                    counts[i] = copies[found].sum()
                    links_a.append(np.full(len(found), their_ids[i]))
                    links_b.append(ids[found])
                    if not same:
                        back[found] += their_copies[i]
                a, b = np.concatenate(links_a), np.concatenate(links_b)
                nodes = their_ids if same else np.concatenate([their_ids, ids])
                roots = _roots(nodes, a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array(roots), pa.array(counts if same else np.concatenate([counts, back]))],
                    names=["id", "root", "links"])
    return compare


def _roots(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest linked node of each node within one comparison."""
    order = np.sort(nodes)
    root = np.arange(len(order))
    x, y = np.searchsorted(order, a), np.searchsorted(order, b)
    while True:
        before = root.copy()
        np.minimum.at(root, x, root[y])
        np.minimum.at(root, y, root[x])
        root = root[root]
        if (root == before).all():
            return order[root[np.searchsorted(order, nodes)]]


def near_vector_groups(vectors: DataFrame, least: float = 0.98, shard_size: int = 20_000) -> DataFrame:
    """Link vectors of equal label by cosine and group them.

    ``vectors`` needs a unique ``vec_id``, an ``embedding`` (array of numbers) and
    a ``label``; other columns are ignored.  Pairs of equal label and length with
    a cosine of ``least`` or more are linked.  Returns one row per vector:
    ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (smallest
    id reachable) and ``kept`` (it is that id).  Vectors without a label, null or
    zero ones, and those with null, infinite or NaN parts stay alone.  Equal
    vectors are indexed once and counted as often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & sound)
    key = ["label", "vector"]
    classes = stored(usable.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                     .withColumn("size", F.size("vector")), "vector_classes")
    members = stored(usable.join(classes.select(*key, "id", "copies"), key).select("vec_id", "id", "copies"), "vector_members")
    shards = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    dealt = classes.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    kind = dict(classes.dtypes)["label"]
    graphs = stored(dealt.select("label", "size", "shard", "id", "copies", "vector").groupBy("label", "size", "shard").applyInArrow(
        _index, f"label {kind}, size int, shard long, graph binary"), "vector_graphs")
    others = graphs.select("label", "size", F.col("shard").alias("second"), F.col("graph").alias("other"))
    pairs = graphs.join(others, ["label", "size"]).where("shard <= second").select(
        "graph", F.expr("if(shard = second, null, other)").alias("other"), F.expr("shard = second").alias("same"))
    found = stored(pairs.repartition(F.xxhash64("graph", "other")).mapInArrow(_compare(least), "id long, root long, links long"), "vector_links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    within = members.where("vec_id <> id").select(F.col("vec_id").alias("a"), F.col("id").alias("b"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).union(within)).withColumnRenamed("id", "vec_id")
    linked = members.join(counts, "id").select("vec_id", (F.col("links") + F.col("copies") - 1).alias("n"))
    return (rows.select("vec_id").join(linked, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id = component_id")))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings, within their labels."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))
