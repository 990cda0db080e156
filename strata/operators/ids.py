"""Dense integer ids for string keys (model inputs need int ids)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.joins import maybe_broadcast
from strata.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def dense_ids(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Distinct values of ``column`` numbered 0..n-1, fixed for every later use.

    Values get ``monotonically_increasing_id`` (partition index in the high
    bits, position in the low bits) and are checkpointed, so recomputation
    can never renumber them.  Per-partition counts (one row per partition)
    give each partition's offset; the numbering never funnels rows through
    one task or the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    tagged = values.withColumn("__mono", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("__mono"), 33)
    pos = F.col("__mono").bitwiseAND(F.lit(_LOW_BITS))
    counts = tagged.groupBy(part.alias("__part")).agg((F.max(pos) + 1).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    joined = tagged.join(maybe_broadcast(offsets.select("__part", "__offset")), part == F.col("__part"))
    return joined.select(column, (F.col("__offset") + pos).cast("int").alias(id_column))
