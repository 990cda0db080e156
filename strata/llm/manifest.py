"""A Merkle manifest of a data set: one digest for all documents, and a proof for each.

Every group of documents is a tree over its leaves in order, and the groups'
roots are the leaves of one more tree.  Trees are cut into blocks that one task
can reduce, so that a group of any size is spread over many tasks: on the way up
each block becomes one node of the next round, and on the way down the nodes of
a block are cogrouped with the proof of the block itself.

A proof is a text.  Its steps, separated by ``;``, go from the leaf to the root;
each lists the digests of one run, separated by commas, with ``*`` for the own one.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.work import stored
from strata.operators.joins import maybe_broadcast
from strata.sources.tables import read_table

RUN = 3


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(digest: str, proof: str) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for step in filter(None, proof.split(";")):
        digest = _digest(step.replace("*", digest).replace(",", ""))
    return digest


def _levels(digests: list[str], size: int, depth: int) -> list[list[str]]:
    """The levels of one block, up to ``depth``, of a tree with ``size`` nodes; the last one has a single node."""
    levels = [digests]
    while len(levels) <= depth if size > RUN ** depth else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_digest("".join(last[i:i + RUN])) for i in range(0, len(last), RUN)])
    return levels


def _step(level: list[str], i: int) -> str:
    first = i - i % RUN
    return ",".join("*" if j == i else level[j] for j in range(first, min(first + RUN, len(level))))


def _reduce(depth: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The single node that a block of nodes becomes."""
    def reduce(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        size, block = int(nodes["size"].iloc[0]), RUN ** depth
        top = _levels(list(nodes["digest"]), size, depth)[-1][0]
        return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "at": nodes["at"].iloc[:1] // block, "size": -(-size // block), "digest": top})
    return reduce


def _prove(columns: list[str], outer: list[str], depth: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Join the steps within a block with the proof of the block, and fold what was received."""
    def join(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        levels = _levels(list(nodes["digest"]), int(nodes["size"].iloc[0]), depth)
        steps = [[_step(level, i) for i in range(len(level))] for level in levels[:-1]]
        rest = [above["proof"].iloc[0]] if above["proof"].iloc[0] else []
        out = nodes[columns].copy()
        out["proof"] = [";".join([level[i // RUN ** k] for k, level in enumerate(steps)] + rest) for i in range(len(nodes))]
        for name in outer:
            out[name] = above[name].iloc[0]
        if "received" in columns:
            out["received"] = [fold(r or d, p) for r, d, p in zip(nodes["received"], nodes["digest"], out["proof"])]
        return out
    return join


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``at`` in its tree and the tree's ``size``, in ``order``.

    Rows are sorted by ranges, numbered within their range, and moved by the
    rows of the same tree in earlier ranges; no tree is gathered in one task.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id()), "manifest_order")
    part = F.shiftright("row", 33).alias("part")
    ranges = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (rows.withColumn("part", part).join(maybe_broadcast(ranges, 200_000), ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _rounds(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes, then what their blocks become, until every tree is a single node."""
    rounds, size = [nodes], 2
    while size > 1:
        blocks = rounds[-1].select("tree", "at", "size", "digest").groupBy("tree", F.expr(f"at div {RUN ** depth}"))
        rounds.append(stored(blocks.applyInPandas(_reduce(depth), "tree string, at long, size long, digest string"), "manifest_nodes"))
        size = rounds[-1].agg(F.max("size")).first()[0] or 0
    return rounds


def _proven(rounds: list[DataFrame], above: DataFrame, outer: list[str], depth: int) -> DataFrame:
    """The nodes of the first round with their proofs and ``outer``, given those of the single nodes of the last."""
    for nodes in reversed(rounds[:-1]):
        columns = [c for c in nodes.columns if c != "size"]
        types = {**dict(above.dtypes), **dict(nodes.dtypes)}
        above = (nodes.groupBy("tree", F.expr(f"at div {RUN ** depth}"))
                 .cogroup(above.select("tree", "at", "proof", *outer).groupBy("tree", "at"))
                 .applyInPandas(_prove(columns, outer, depth), ", ".join(f"{c} {types[c]}" for c in [*columns, "proof", *outer])))
    return above


def _leaf(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes; a null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(docs: DataFrame, received: Column | None = None, group: str = "source",
             fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), depth: int = 7) -> DataFrame:
    """Digests and proofs of all documents, and whether a received copy of their texts agrees.

    A leaf is the SHA-256 of ``fields``.  The leaves of each ``group``, by ``doc_id``,
    and then the groups' roots, by name with null first, are reduced in runs of three.
    ``received`` gives the text as a copy holds it (default: unchanged).  Returns one
    row per document: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``,
    ``folded_root`` (from the received text and the proof) and ``verified`` (it is the root).
    One task reduces blocks of ``3 ** depth`` nodes.  Repeated rows are leaves of their own; other columns are ignored.
    """
    leaf = _leaf([F.col(f) for f in fields])
    copy = leaf if received is None else _leaf([received if f == "text" else F.col(f) for f in fields])
    leaves = stored(docs.select(F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("tree"),
                                F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("digest"), copy.alias("received")),
                    "manifest_leaves")
    groups = _rounds(_placed(leaves, ["doc_id", "digest"]), depth)
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = _rounds(_placed(subroots, ["name"]), depth)
    top = whole[-1].select("tree", "at", F.lit("").alias("proof"), F.col("digest").alias("root"))
    tops = stored(_proven(whole, top, ["root"], depth).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"), "root"), "manifest_tops")
    return _proven(groups, tops, ["subroot", "root"], depth).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", F.col("received").alias("folded_root"),
        F.expr("received = root").alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every other text lost its line ends."""
    damaged = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return manifest(read_table(spark, data_dir, "documents"), damaged).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", ",*;", ""), 256).alias("proof_sha256"), "folded_root", "verified")
