"""Dense period grids with running totals.

Snapshots and cumulative balances need a row for every period of every key
from the key's first activity, idle periods included.  Instead of joining a
key x period spine back to the facts, running sums and the key's next active
period (``lead``) are computed on the aggregated rows in one window, and each
row is then expanded to itself plus the idle periods up to the next active
one, carrying its balance: one shuffle on the key, one sort of the aggregated
rows, no join.  NULL key parts partition as values of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def densify_running(df: DataFrame, keys: list[str], period: str, last: int,
                    running: dict[str, str], step: int = 1,
                    seed: DataFrame | None = None) -> DataFrame:
    """Fill idle periods and add running sums.

    ``df`` has one row per key and integer ``period`` (month index, day
    number, ...).  For every key the output has one row per period from the
    key's first one through ``last`` (stepping by ``step``).  Columns named in
    ``running`` are 0 in filled periods and get a running sum under the
    mapped name.  ``seed`` optionally holds opening balances per key (columns
    ``keys`` + the running names) added to every running sum, so a later run
    can continue from a previous snapshot.
    """
    values = list(running)
    base = df.select(*keys, period, *values)
    w = Window.partitionBy(*keys).orderBy(period)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    # Running sums and the next active period come from one window over the
    # aggregated rows; a balance stays constant across the idle periods that
    # the expansion adds, so the expanded grid needs no second sort.
    base = base.withColumn("__next", F.coalesce(F.lead(period).over(w), F.lit(last + step)))
    for v, name in running.items():
        base = base.withColumn(name, F.sum(v).over(run))
    expanded = base.withColumn(
        "__p", F.explode(F.sequence(F.col(period), F.col("__next") - step, F.lit(step))))
    out = expanded.select(
        *keys, F.col("__p").alias(period),
        *[F.when(F.col("__p") == F.col(period), F.col(v)).otherwise(F.lit(0).cast(
            df.schema[v].dataType)).alias(v) for v in values],
        *[F.col(name) for name in running.values()])
    if seed is not None:
        from strata.operators.joins import join_null_safe
        opening = seed.select(*keys, *[F.col(n).alias(f"__seed_{n}") for n in running.values()])
        out = join_null_safe(out, opening, keys, "left")
        for name in running.values():
            out = out.withColumn(name, F.col(name) + F.coalesce(F.col(f"__seed_{name}"), F.lit(0)))
            out = out.drop(f"__seed_{name}")
    return out


def carry_forward(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Fill NULLs in ``columns`` with the last known value per key along ``order``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in columns:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return out


def fill_prices(snapshots: DataFrame, current: DataFrame, historic: DataFrame, keys: list[str],
                period: str, price: str) -> DataFrame:
    """Attach a price to every snapshot period, carrying the last known price forward.

    ``current`` and ``historic`` valuations (keys, period, price) are unioned
    (current wins on the same period) and joined to the snapshots; periods
    without a valuation take the latest earlier one.
    """
    vals = (historic.select(*keys, period, price, F.lit(0).alias("__src"))
            .unionByName(current.select(*keys, period, price, F.lit(1).alias("__src"))))
    vals = vals.groupBy(*keys, period).agg(F.max_by(price, "__src").alias(price))
    grid = snapshots.select(*keys, period).distinct().unionByName(vals.select(*keys, period)).distinct()
    filled = carry_forward(grid.join(vals, [*keys, period], "left"), keys, period, [price])
    return snapshots.join(filled, [*keys, period], "left")
