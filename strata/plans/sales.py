"""Sales orders: current state of the order item log and order reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import month_start, shift_decimals, sunday_week_start
from strata.operators import cdc, currency
from strata.plans.refdata import daily_fx_rates
from strata.plans.settings import DEFAULT_CLIENT, TARGET_CURRENCIES
from strata.session import run_dir
from strata.sources.sinks import VersionedTable
from strata.sources.tables import read_table

ITEM_KEY = ["mandt", "vbeln", "posnr"]


def order_items_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One live row per sales order item from the change log.

    Newest ``recordstamp`` per (mandt, vbeln, posnr) wins, ties resolved
    D > U > I > NULL flag; deleted winners drop the item.
    """
    log = read_table(spark, data_dir, "order_item_log")
    return cdc.current_state(log, ITEM_KEY)


def write_order_items_state(spark: SparkSession, data_dir: str, target_root: str) -> int:
    """Write the current-state table as a new version; rerunning is idempotent."""
    return VersionedTable(spark, target_root).write(order_items_current_state(spark, data_dir))


def merge_order_items(spark: SparkSession, target_root: str, log: DataFrame) -> int:
    """Merge a change log into the versioned current-state table at ``target_root``.

    Reads the committed version, applies the increment and commits the next
    version.  A failed merge leaves the committed version untouched, so the
    merge is simply run again.
    """
    table = VersionedTable(spark, target_root)
    merged = cdc.merge_changes(table.read(), log, ITEM_KEY)
    return table.write(merged)


def order_items_merge_increment(spark: SparkSession, data_dir: str,
                                cutoff: dt.datetime = dt.datetime(2024, 7, 1,
                                                                  tzinfo=dt.timezone.utc)) -> DataFrame:
    """Incremental load: state from log rows before ``cutoff``, then merge the rest.

    The initial target is written, the increment is merged into the written
    target, and the merged version is returned.  Equals the full rebuild.
    """
    log = read_table(spark, data_dir, "order_item_log")
    root = run_dir(spark, "order_items")
    table = VersionedTable(spark, root)
    cut = F.lit(cutoff).cast("timestamp")
    table.write(cdc.current_state(log.where(F.col("recordstamp") < cut), ITEM_KEY))
    merge_order_items(spark, root, log)
    return table.read()


def sales_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines with decimal-corrected values and order date parts."""
    items = order_items_current_state(spark, data_dir)
    return items.select(
        *ITEM_KEY, "matnr", "werks", "kwmeng",
        shift_decimals("netwr", "waerk").alias("net_value"),
        "waerk", "erdat",
        F.year("erdat").alias("order_year"), F.month("erdat").alias("order_month"),
        sunday_week_start("erdat").alias("order_week_start"),
        F.col("abgru").isNotNull().alias("rejected"))


def nested_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers with their lines as a sorted array of structs."""
    items = order_items_current_state(spark, data_dir)
    line = F.struct("posnr", "matnr", "kwmeng", "netwr", "abgru")
    return (items.groupBy("mandt", "vbeln")
            .agg(F.min("erdat").alias("order_date"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum("netwr").cast("decimal(38,2)").alias("total_net_value"),
                 F.array_sort(F.collect_set("waerk")).alias("currencies"),
                 F.bool_and(F.col("abgru").isNotNull()).alias("all_rejected"),
                 F.bool_or(F.col("abgru").isNotNull()).alias("any_rejected"),
                 F.array_sort(F.collect_list(line)).alias("lines")))


def order_value_quantiles(spark: SparkSession, data_dir: str,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of line values per plant and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a plant with
    most of the orders is summarised map-side; ``accuracy`` 10000 bounds the
    rank error to 1/10000 of the group size.
    """
    items = order_items_current_state(spark, data_dir)
    pct = F.percentile_approx(F.col("netwr").cast("double"), [0.5, 0.95], accuracy)
    return (items.groupBy("werks", month_start("erdat").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_lines"), pct.alias("__p"))
            .select("werks", "month_start", "n_lines",
                    F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p95")))


def orders_daily(spark: SparkSession, data_dir: str, targets=tuple(TARGET_CURRENCIES),
                 client: str = DEFAULT_CLIENT) -> DataFrame:
    """Daily order counts and values per plant in each target currency.

    Lines are first summed per day, plant, currency and order, so the
    currency fan-out and the rate join touch one row per order instead of
    one per line; a missing rate marks the group's conversion incomplete.
    """
    lines = sales_order_lines(spark, data_dir)
    per_order = lines.groupBy("erdat", "werks", "waerk", "vbeln").agg(
        F.sum("net_value").alias("net_value"), F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("rejected")).alias("n_rejected_lines"))
    rates = daily_fx_rates(spark, data_dir)
    conv = currency.convert(per_order, rates, "net_value", "waerk", "erdat", list(targets),
                            mandt=F.lit(client), out="converted")
    return (conv.groupBy("erdat", "werks", "target_currency")
            .agg(F.count_distinct("vbeln").alias("n_orders"),
                 F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("n_rejected_lines").cast("bigint").alias("n_rejected_lines"),
                 F.sum("converted").alias("value"),
                 F.bool_or(F.col("converted").isNull()).alias("incomplete_conversion")))


_ITEM_ORDER = ("matnr DESC NULLS LAST, werks DESC NULLS LAST, kwmeng DESC NULLS LAST, "
               "netwr DESC NULLS LAST, waerk DESC NULLS LAST, erdat DESC NULLS LAST, "
               "abgru DESC NULLS LAST, arktx DESC NULLS LAST")

ORDER_ITEMS_WINNERS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (
      PARTITION BY mandt, vbeln, posnr
      ORDER BY recordstamp DESC,
               CASE operation_flag WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
               {_ITEM_ORDER}, operation_flag DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn
  FROM order_item_log
  WHERE mandt IS NOT NULL AND vbeln IS NOT NULL AND posnr IS NOT NULL) WHERE rn = 1
"""

ORDER_ITEMS_CURRENT_STATE_SQL = f"""
SELECT mandt, vbeln, posnr, matnr, werks, kwmeng, netwr, waerk, erdat, abgru, arktx, recordstamp
FROM ({ORDER_ITEMS_WINNERS_SQL}) w
WHERE NOT (coalesce(operation_flag = 'D', false) OR coalesce(is_deleted, false))
"""

_SHIFT = ("CASE waerk WHEN 'JPY' THEN CAST(netwr * 100 AS DECIMAL(20,3)) "
          "WHEN 'KWD' THEN CAST(netwr * 0.1 AS DECIMAL(20,3)) ELSE CAST(netwr AS DECIMAL(20,3)) END")

SALES_ORDER_LINES_SQL = f"""
SELECT mandt, vbeln, posnr, matnr, werks, kwmeng, {_SHIFT} AS net_value, waerk, erdat,
       CAST(year(erdat) AS INTEGER) AS order_year, CAST(month(erdat) AS INTEGER) AS order_month,
       CAST(erdat - CAST(dayofweek(erdat) AS INTEGER) AS DATE) AS order_week_start,
       abgru IS NOT NULL AS rejected
FROM ({ORDER_ITEMS_CURRENT_STATE_SQL}) s
"""

NESTED_SALES_ORDERS_SQL = f"""
SELECT mandt, vbeln, min(erdat) AS order_date, count(*) AS n_lines,
       CAST(sum(netwr) AS DECIMAL(38,2)) AS total_net_value,
       list_sort(list(DISTINCT waerk)) AS currencies,
       bool_and(abgru IS NOT NULL) AS all_rejected, bool_or(abgru IS NOT NULL) AS any_rejected,
       list({{'posnr': posnr, 'matnr': matnr, 'kwmeng': kwmeng, 'netwr': netwr, 'abgru': abgru}}
            ORDER BY posnr, matnr, kwmeng, netwr, abgru NULLS FIRST) AS lines
FROM ({ORDER_ITEMS_CURRENT_STATE_SQL}) s
GROUP BY mandt, vbeln
"""


def _orders_daily_sql() -> str:
    from strata.plans.refdata import DAILY_FX_RATES_SQL
    return f"""
WITH d AS ({DAILY_FX_RATES_SQL}),
l AS ({SALES_ORDER_LINES_SQL}),
t AS (SELECT unnest(['EUR', 'USD']) AS target_currency),
j AS (SELECT l.*, t.target_currency,
             CAST(l.net_value AS DOUBLE) * CASE WHEN l.waerk = t.target_currency THEN 1.0 ELSE d.rate END AS converted
      FROM l CROSS JOIN t LEFT JOIN d ON d.mandt = '100' AND d.kurst = 'M' AND d.fcurr = l.waerk
        AND d.tcurr = t.target_currency AND d.date = l.erdat AND d.fcurr <> d.tcurr)
SELECT erdat, werks, target_currency, count(DISTINCT vbeln) AS n_orders, count(*) AS n_lines,
       count(*) FILTER (WHERE rejected) AS n_rejected_lines, sum(converted) AS value,
       bool_or(converted IS NULL) AS incomplete_conversion
FROM j GROUP BY erdat, werks, target_currency
"""


ORDERS_DAILY_SQL = _orders_daily_sql()
