"""Stock categories of goods movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stock category rules, first match wins:
# (stock types, movement types, debit/credit, special stock, category).
# None matches anything; a NULL stock type counts as ''.
STOCK_RULES = (
    (("F", ""), ("322", "323", "344", "341"), "H", None, "Unrestricted"),
    (("F", ""), ("321", "324", "343", "342"), "S", None, "Unrestricted"),
    (("F", ""), ("322", "323", "349"), "S", None, "QualityInspection"),
    (("F", ""), ("321", "324", "350"), "H", None, "QualityInspection"),
    (("F", ""), ("344", "350"), "S", None, "Blocked"),
    (("F", ""), ("343", "349"), "H", None, "Blocked"),
    (("F", ""), ("651",), "S", None, "BlockedReturns"),
    (("F", ""), ("351",), "S", None, "InTransit"),
    (("F", ""), ("352",), "H", None, "InTransit"),
    (("F", ""), ("341",), "S", None, "Restricted"),
    (("F", ""), ("342",), "H", None, "Restricted"),
    (("F", ""), None, None, "K", "VendorManaged"),
    (("3", "S"), None, None, None, "Blocked"),
    (("X", "2"), None, None, None, "QualityInspection"),
)
DEFAULT_CATEGORY = "Unrestricted"


def stock_category(rules=STOCK_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """A ``CASE`` chain over insmk, bwart, shkzg and sobkz built from ``rules``."""
    insmk = F.coalesce(F.col("insmk"), F.lit(""))
    expr = None
    for types, moves, side, special, category in rules:
        cond = insmk.isin(list(types))
        if moves is not None:
            cond = cond & F.col("bwart").isin(list(moves))
        if side is not None:
            cond = cond & (F.col("shkzg") == side)
        if special is not None:
            cond = cond & (F.col("sobkz") == special)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(default)


def remaining_layers(receipts: DataFrame, stock: DataFrame, keys: list[str], date: str = "date", quantity: str = "received") -> DataFrame:
    """What is left of each receipt when goods leave in the order in which they came.

    ``receipts`` has one row per key and ``date``, ``stock`` one per key with
    ``on_hand``.  The stock left is the latest receipts: summed from the newest
    on, those within ``on_hand`` are whole and the one that crosses it is cut.
    Stock beyond all receipts gives a layer without a date.  Adds ``remaining``.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = receipts.select(*keys, date, quantity, F.sum(quantity).over(newest_first).alias("__upto"))
    layers = summed.join(stock, keys).select(
        *keys, date, F.least(F.col(quantity), F.col("on_hand") - F.col("__upto") + F.col(quantity)).alias("remaining"))
    received = receipts.groupBy(*keys).agg(F.sum(quantity).alias("__all"))
    older = stock.join(received, keys, "left").select(
        *keys, F.lit(None).cast(receipts.schema[date].dataType).alias(date), (F.col("on_hand") - F.coalesce("__all", F.lit(0))).alias("remaining"))
    return layers.unionByName(older).where("remaining > 0")


def total_until(events: DataFrame, probes: DataFrame, keys: list[str], date: str, quantity: str, out: str) -> DataFrame:
    """Add to each probe the sum of ``quantity`` over the events of its keys up to and including its ``date``.

    Events and probes share one sorted window, so no probe is compared with every event.
    """
    rest = [c for c in probes.columns if c not in (*keys, date)]
    tagged = events.select(*keys, date, quantity, F.lit(None).cast(probes.select(F.struct(*rest)).schema[0].dataType).alias("__probe"))
    asked = probes.select(*keys, date, F.lit(None).cast(events.schema[quantity].dataType).alias(quantity), F.struct(*rest).alias("__probe"))
    running = Window.partitionBy(*keys).orderBy(date).rangeBetween(Window.unboundedPreceding, 0)
    summed = tagged.unionByName(asked).withColumn(out, F.coalesce(F.sum(quantity).over(running), F.lit(0)))
    return summed.where("__probe IS NOT NULL").select(*keys, date, "__probe.*", out)
