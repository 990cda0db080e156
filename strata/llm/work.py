"""Shared steps of the corpus operators: written intermediates, row selection and linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_dir

# Ids sent to every executor at most (8 bytes each); more are joined by shuffling.
BROADCAST_IDS = 4_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its own tasks only.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the distinct, stored ``ids``.

    The ids are sent to every executor while their counted number is small, so
    that wide rows are filtered before they are shuffled.
    """
    side = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return df.join(side, column, "left_semi")


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """Smallest id reachable over undirected links ``a``, ``b``: rows ``id``, ``component``.

    Only linked ids appear.  Every round links each id's neighbours to the
    smallest of them (first those with a larger id, then those with a smaller
    one) until each group is a star; that takes about log(n) rounds and never
    gathers a group in one task.  Equal links are merged before each shuffle.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), label)
    before = None
    while before != (now := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        before = now
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(low.select("a", F.col("m").alias("b"))).distinct())
        pairs = stored(small, label)
    roots = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
