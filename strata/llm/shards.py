"""Balanced shards by a k-d tree over document metadata, in DataFrame operations only.

Every node of the tree is cut across its widest metadata dimension at the
point that divides its bytes in the wanted ratio.  The points of a whole level
are found together from byte histograms of bounded size, which are narrowed
until a cut is exact or its bin holds a negligible share of a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.work import stored
from strata.sources.tables import read_table

_BINS = 2048
_SCALE = (1 << 31) - 1
# Rows numbered by one task.
_SLOT_ROWS = 100_000


def _position(column: str, low: float | None, high: float | None) -> Column:
    """Place of a value along its dimension, 0 to 2**31 - 1: numbers by size, other values by hash; nulls first."""
    if low is None:
        return F.coalesce(F.pmod(F.xxhash64(column), F.lit(_SCALE)), F.lit(0))
    share = (F.col(column).cast("double") - F.lit(low)) / F.lit(max(high - low, 1e-300))
    return F.coalesce((share * _SCALE).cast("long"), F.lit(0).cast("long"))


def _pick(values: list[int], node: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), node + 1)


def _cuts(rows: DataFrame, keys: list[str], leaves: list[int], tolerance: float) -> tuple[list[int], list[int]]:
    """For each node, its widest dimension and the key below which its left part lies."""
    spans = {r["node"]: r for r in rows.groupBy("node").agg(
        F.sum("size").alias("bytes"), *[F.min(k).alias(f"low_{k}") for k in keys],
        *[F.max(k).alias(f"high_{k}") for k in keys]).collect()}
    wide, low, high, below, want = [], [], [], [], []
    for node, n in enumerate(leaves):
        s = spans.get(node)
        dim = max(range(len(keys)), key=lambda i: s[f"high_{keys[i]}"] - s[f"low_{keys[i]}"]) if s else 0
        wide.append(dim)
        low.append(s[f"low_{keys[dim]}"] if s else 0)
        high.append(s[f"high_{keys[dim]}"] + 1 if s else 1)
        below.append(0)
        want.append(s["bytes"] * (n // 2) / n if s and n > 1 else None)
    open_ = {i for i, w in enumerate(want) if w is not None}
    key = F.element_at(F.array(*keys), (_pick(wide, F.col("node")) + 1).cast("int"))
    while open_:
        step = [max(1, -(-(high[i] - low[i]) // _BINS)) for i in range(len(leaves))]
        node = F.col("node")
        inside = rows.withColumn("key", key).where(
            node.isin(*open_) & (F.col("key") >= _pick(low, node)) & (F.col("key") < _pick(high, node)))
        gap = F.col("key") - _pick(low, node)
        bins = (inside.select("node", gap.alias("gap"), _pick(step, node).alias("step"), "size")
                .groupBy("node", F.expr("gap div step").alias("bin")).agg(F.sum("size").alias("bytes")))
        found: dict[int, list] = {}
        for r in bins.collect():
            found.setdefault(r["node"], []).append((r["bin"], r["bytes"]))
        for i in list(open_):
            for b, held in sorted(found.get(i, [])):
                if below[i] + held > want[i]:
                    low[i], high[i] = low[i] + b * step[i], low[i] + (b + 1) * step[i]
                    if step[i] == 1 or held <= tolerance:
                        low[i] += step[i] if want[i] - below[i] > held / 2 else 0
                        open_.discard(i)
                    break
                below[i] += held
            else:
                low[i] = high[i]
                open_.discard(i)
    return wide, low


def balanced_shards(docs: DataFrame, shards: int = 24, dimensions: tuple[str, ...] = ("source", "lang", "n_chars"),
                    group_share: float = 0.25) -> DataFrame:
    """Put documents into ``shards`` shards of near-equal bytes, similar metadata together.

    A document weighs its UTF-8 bytes and 8 more.  Equal texts stay in one
    shard as long as they make at most ``group_share`` of a shard, which can tip a
    shard by half of that; a larger group of copies is spread by id, and its
    rows say so in ``spread``.  Null and empty texts are equal.  ``dimensions`` are columns of any simple type; null values
    come first.  Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``:
    what the shards are equal in), ``shard``, ``slot`` (0, 1, ... in each shard),
    ``grown_shard`` (null: another number of shards deals everything anew) and ``spread``.
    """
    text = F.coalesce("text", F.lit(""))
    types = dict(docs.dtypes)
    light = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same"),
                               *[F.col(d).alias(f"d{i}") for i, d in enumerate(dimensions)]), "shard_rows")
    numbers = [i for i, d in enumerate(dimensions) if types[d].split("(")[0] in
               ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")]
    known = light.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count("*").alias("rows"),
                      *[f(f"d{i}").cast("double").alias(f"{f.__name__}{i}") for i in numbers for f in (F.min, F.max)]).first()
    target = known["bytes"] / shards

    groups = light.groupBy("same").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"), *[
        F.min(f"d{i}").alias(f"g{i}") for i in range(len(dimensions))]).where("copies > 1").drop("copies")
    rows = light.join(groups, "same", "left")
    spread = F.coalesce(F.col("bytes") > group_share * target, F.lit(False))
    tie = F.pmod(F.when(spread, F.xxhash64("doc_id")).otherwise(F.col("same")), F.lit(1 << 31))
    keys = [f"k{i}" for i in range(len(dimensions))]
    at = [_position(f"v{i}", known[f"min{i}"] if i in numbers else None, known[f"max{i}"] if i in numbers else None)
          for i in range(len(dimensions))]
    rows = rows.select("doc_id", "size", "text_crc32", spread.alias("spread"), tie.alias("tie"), *[
        F.when(F.col("bytes").isNull(), F.col(f"d{i}")).otherwise(F.col(f"g{i}")).alias(f"v{i}") for i in range(len(dimensions))])
    rows = stored(rows.select("doc_id", "size", "text_crc32", "spread", *[
        (F.shiftleft(a.cast("long"), 31) + F.col("tie")).alias(k) for a, k in zip(at, keys)]), "shard_keys")

    placed, leaves = rows.withColumn("node", F.lit(0)), [shards]
    while max(leaves) > 1:
        wide, cuts = _cuts(placed, keys, leaves, target / 1000)
        node = F.col("node")
        key = F.element_at(F.array(*keys), (_pick(wide, node) + 1).cast("int"))
        halves = [(n // 2, n - n // 2) if n > 1 else (n,) for n in leaves]
        first = [sum(len(h) for h in halves[:i]) for i in range(len(halves))]
        right = [int(len(h) > 1) for h in halves]
        side = F.when(key >= _pick(cuts, node), _pick(right, node)).otherwise(F.lit(0))
        placed = stored(placed.withColumn("node", (_pick(first, node) + side).cast("int")), "shard_nodes")
        leaves = [n for h in halves for n in h]

    parts = max(1, -(-known["rows"] // (shards * _SLOT_ROWS)))
    placed = placed.select("doc_id", "size", "text_crc32", "spread", F.col("node").alias("shard"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return placed.withColumn("number", number).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("number")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "spread")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return balanced_shards(read_table(spark, data_dir, "documents"))
