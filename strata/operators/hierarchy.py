"""Hierarchies: flattening parent/child edges, leaf ranges and ancestor closure.

Hierarchy edges are small reference data, but the walk is still a Spark job:
each level is one broadcast join of the frontier against the edges, and
every few levels the frontier is checkpointed to the shared checkpoint folder
so the plan does not grow with the depth.  The loop ends when a level adds no row; a path array
stops the walk at a node already on the current path, so cycles terminate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import maybe_broadcast
from strata.session import ensure_checkpoint_dir


def hierarchy_paths(edges: DataFrame, scope: list[str], parent: str = "parent",
                    child: str = "child", checkpoint_every: int = 3) -> DataFrame:
    """Every path from a root: ``scope + [root, node, parent, level, path]``.

    ``edges`` holds ``scope`` columns plus ``parent`` and ``child``.  Roots are
    parents that are never a child within their scope.  A node reached by
    several paths appears once per path.  Every ``checkpoint_every`` levels
    the frontier is checkpointed, which bounds the plan of deep hierarchies
    without paying a checkpoint for every level.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(*scope, F.col(parent).alias("__p"), F.col(child).alias("__c")).distinct()
    children = e.select(*scope, F.col("__c").alias("__p"))
    roots = e.select(*scope, "__p").distinct().join(children, scope + ["__p"], "left_anti")
    frontier = roots.select(*scope, F.col("__p").alias("root"), F.col("__p").alias("node"),
                            F.lit(None).cast("string").alias("parent"), F.lit(0).alias("level"),
                            F.array(F.col("__p")).alias("path"))
    e = maybe_broadcast(e)
    levels = [frontier.checkpoint()]
    depth = 0
    while True:
        last = levels[-1].alias("f")
        x = e.alias("x")
        on = [F.col(f"f.{c}") == F.col(f"x.{c}") for c in scope] + [F.col("f.node") == F.col("x.__p")]
        step = (last.join(x, on, "inner")
                .where(~F.array_contains(F.col("f.path"), F.col("x.__c")))
                .select(*[F.col(f"f.{c}").alias(c) for c in scope], F.col("f.root").alias("root"),
                        F.col("x.__c").alias("node"), F.col("f.node").alias("parent"),
                        (F.col("f.level") + 1).alias("level"),
                        F.concat(F.col("f.path"), F.array(F.col("x.__c"))).alias("path")))
        depth += 1
        if depth % checkpoint_every == 0:
            step = step.checkpoint()
        if step.isEmpty():
            break
        levels.append(step)
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out


def flatten_hierarchy(paths: DataFrame, scope: list[str]) -> DataFrame:
    """One row per (root, node, parent, level) reachable from a root."""
    return paths.select(*scope, "root", "node", "parent", "level").distinct()


def range_members(members: DataFrame, value: str, ranges: DataFrame, group: list[str]) -> DataFrame:
    """Members inside a group's include ranges and outside its exclude ranges.

    ``ranges`` has ``group`` plus ``valsign`` (I/E), ``valoption`` (BT/EQ),
    ``valfrom`` and ``valto``.  The range side is small and broadcast; the
    member side is streamed through a nested-loop range join.
    """
    r = ranges.select(*group, "valsign", "valoption", "valfrom", "valto")
    r = maybe_broadcast(r)
    v = members[value]
    cover = (((r["valoption"] == "BT") & (r["valfrom"] <= v) & (v <= r["valto"]))
             | ((r["valoption"] == "EQ") & (v == r["valfrom"])))
    hits = members.join(r, cover, "inner").select(*[r[g] for g in group], v.alias(value), r["valsign"])
    inc = hits.where(F.col("valsign") == "I").select(*group, value).distinct()
    exc = hits.where(F.col("valsign") == "E").select(*group, value).distinct()
    return inc.join(exc, group + [value], "left_anti")


def ancestors_of(paths: DataFrame, scope: list[str], include_root: bool = False) -> DataFrame:
    """For each (root, node) path: every node on it with its level.

    Output ``scope + [root, leaf, ancestor, level]`` with ``leaf`` the path's
    last node; the root itself is left out unless ``include_root``.
    """
    exploded = paths.select(*scope, "root", F.col("node").alias("leaf"),
                            F.posexplode("path").alias("level", "ancestor"))
    if not include_root:
        exploded = exploded.where(F.col("level") > 0)
    return exploded.distinct()


def prune_subtree(paths: DataFrame, node: str) -> DataFrame:
    """Paths not passing through ``node`` (the node and its descendants removed)."""
    return paths.where(~F.array_contains("path", node))


def prefix_hierarchy(codes: DataFrame, level_lengths: list[int], code: str = "code",
                     text: str = "text") -> DataFrame:
    """Levels, parent, text array and slash path of prefix-coded hierarchy codes.

    A code of length ``level_lengths[i]`` is at level ``i + 1``; its parent is
    its prefix one level up.  Every code is expanded to its prefixes (at most
    one per level) and joined to the code texts on the prefix: an equi join
    instead of a prefix-match join.
    """
    lengths = F.array(*[F.lit(n) for n in level_lengths])
    prefixes = codes.select(code, F.posexplode(F.filter(lengths, lambda n: n <= F.length(F.col(code))))
                            .alias("__lvl", "__len"))
    prefixes = prefixes.withColumn("__prefix", F.substring(F.col(code), F.lit(1), F.col("__len")))
    texts = codes.select(F.col(code).alias("__prefix"), F.col(text).alias("__text"))
    joined = prefixes.join(texts, "__prefix", "left")
    agg = joined.groupBy(code).agg(F.array_sort(F.collect_list(F.struct("__lvl", "__prefix", "__text")))
                                   .alias("__path"))
    n = len(level_lengths)
    cols = [F.get(F.col("__path"), i)["__prefix"].alias(f"level{i + 1}") for i in range(n)]
    return agg.select(
        code, F.size("__path").alias("level"),
        F.when(F.size("__path") > 1, F.get(F.col("__path"), F.size("__path") - 2)["__prefix"]).alias("parent"),
        *cols,
        F.transform("__path", lambda s: s["__text"]).alias("texts"),
        F.array_join(F.transform("__path", lambda s: s["__prefix"]), "/").alias("path"))


def nearest_prefixes(codes: DataFrame, code: str) -> DataFrame:
    """For each code its ``parent`` and ``path``, from which other codes it starts with.

    The parent is the longest such code, NULL for a top one; ``path`` lists all
    of them from the shortest to the code itself.  Levels may be missing and
    codes of one level may differ in length.  Codes meet their prefixes in an
    equi join, one row per character at most.
    """
    own = codes.select(code).where(F.length(code) > 0).distinct()
    prefixes = own.select(code, F.explode(F.transform(F.sequence(F.lit(1), F.length(code)), lambda n: F.substring(F.col(code), F.lit(1), n)))
                          .alias("__prefix"))
    found = prefixes.join(maybe_broadcast(own.select(F.col(code).alias("__prefix"))), "__prefix")
    paths = found.groupBy(code).agg(F.array_sort(F.collect_list("__prefix")).alias("path"))
    return paths.select(code, F.get("path", F.size("path") - 2).alias("parent"), "path")


def interval_owner(values: DataFrame, value: str, ranges: DataFrame, low: str = "valfrom", high: str = "valto", digits: int = 5) -> DataFrame:
    """Join each value with the range that holds it; values in no range keep NULLs.

    Codes are zero-padded numbers of one length.  A range is listed under every
    leading ``digits`` it touches, so that values find it by an equi join instead
    of being compared with all ranges.
    """
    lead = lambda c: F.expr(f"try_cast(substring({c}, 1, {digits}) AS INT)")
    listed = ranges.withColumn("__lead", F.explode(F.sequence(lead(low), lead(high))))
    found = (values.withColumn("__lead", lead(value)).join(maybe_broadcast(listed), "__lead")
             .where(F.col(value).between(F.col(low), F.col(high))).drop("__lead", low, high))
    return values.join(found, value, "left")
