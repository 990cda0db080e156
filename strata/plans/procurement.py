"""Purchasing reports: fulfilment, history and vendor performance.

Receipt history is aggregated per order item before it meets the items, so a
vendor holding a large share of the orders costs one partial aggregation,
not a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import signed
from strata.plans.settings import AS_OF
from strata.sources.tables import read_table

ITEM = ["ebeln", "ebelp"]
D3 = "decimal(38,3)"


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "po_lines").dropDuplicates()


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "po_receipts").dropDuplicates()


def receipt_totals(receipts: DataFrame) -> DataFrame:
    """Per item: signed received and invoiced quantity, last 101 receipt, rejections."""
    q = signed("menge")
    return receipts.groupBy(*ITEM).agg(
        F.sum(F.when(F.col("vgabe") == "1", q)).alias("received"),
        F.sum(F.when(F.col("vgabe") == "2", q)).alias("invoiced"),
        F.max(F.when((F.col("vgabe") == "1") & (F.col("bwart") == "101"), F.col("budat"))).alias("last_receipt"),
        F.bool_or(F.col("bwart").isin("122", "161")).alias("rejected"))


def _fulfilment(items: DataFrame, receipts: DataFrame) -> DataFrame:
    z = F.lit(0).cast(D3)
    totals = receipt_totals(receipts)
    joined = items.join(totals, ITEM, "left")
    received = F.coalesce(F.col("received"), z).cast(D3)
    return (joined.withColumn("received", received)
            .withColumn("invoiced", F.coalesce(F.col("invoiced"), z).cast(D3))
            .withColumn("pending", F.greatest(F.col("menge") - F.col("received"), z).cast(D3))
            .withColumn("complete", F.coalesce(F.col("elikz"), F.lit(False))
                        | (F.col("received") >= F.col("menge")))
            .withColumn("open", F.when(F.col("complete"), z).otherwise(F.col("pending")).cast(D3))
            .withColumn("rejected", F.coalesce(F.col("rejected"), F.lit(False))))


def po_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, received (returns negated), invoiced, pending and open quantity per item."""
    items = _items(spark, data_dir).where(F.col("loekz").isNull())
    f = _fulfilment(items, _receipts(spark, data_dir))
    return f.select(*ITEM, "lifnr", "matnr", "werks", F.col("menge").alias("ordered"),
                    "received", "invoiced", "pending", "open")


def po_history_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods receipts and invoice receipts of existing order items, signed."""
    items = _items(spark, data_dir).select(*ITEM, "lifnr", "matnr").dropDuplicates(ITEM)
    rec = _receipts(spark, data_dir).where(F.col("vgabe").isin("1", "2"))
    kind = F.when(F.col("vgabe") == "1", "goods_receipt").otherwise("invoice_receipt")
    return rec.join(items, ITEM, "inner").select(
        *ITEM, "belnr", "gjahr", "lifnr", "matnr", kind.alias("kind"), "bwart", "budat",
        signed("menge").cast("decimal(14,3)").alias("signed_quantity"), "dmbtr")


def _performance(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    items = _items(spark, data_dir).where(F.col("loekz").isNull() & F.col("retpo").isNull())
    f = _fulfilment(items, _receipts(spark, data_dir))
    done = F.col("complete")
    rec, menge = F.col("received"), F.col("menge")
    lower = rec * 100 >= menge * (F.lit(100) - F.col("untto"))
    upper = F.coalesce(F.col("uebtk"), F.lit(False)) | (rec * 100 <= menge * (F.lit(100) + F.col("uebto")))
    on_time = F.col("last_receipt") <= F.col("eindt")
    in_full = lower & upper
    return f.select(
        *ITEM, "lifnr", "netpr", "peinh",
        F.when(done, F.datediff("last_receipt", "bedat")).alias("cycle_days"),
        "rejected",
        F.when(done, on_time).alias("on_time"),
        F.when(done, in_full).alias("in_full"),
        F.when(done, on_time & in_full).alias("otif"),
        F.when(F.col("invoiced") > 0, F.col("invoiced") == F.col("received")).alias("invoice_accurate"),
        (~done & (F.col("eindt") < F.lit(as_of).cast("date"))).alias("past_due"))


def vendor_performance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per purchase item: cycle time, rejection, on time, in full, OTIF, invoice accuracy, past due.

    Delivery flags stay NULL until the item is complete.  In full requires
    the received quantity to lie within both tolerances.
    """
    return _performance(spark, data_dir, as_of).drop("netpr", "peinh")


def vendor_scorecard(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per vendor: items per delivery outcome, average unit price and lead time."""
    p = _performance(spark, data_dir, as_of)
    return p.groupBy("lifnr").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("on_time")).alias("n_on_time"),
        F.count_if(F.col("in_full")).alias("n_in_full"),
        F.count_if(F.col("otif")).alias("n_otif"),
        F.count_if(F.col("rejected")).alias("n_rejected"),
        F.count_if(F.col("past_due")).alias("n_past_due"),
        F.avg(F.col("netpr").cast("double") / F.col("peinh").cast("double")).alias("avg_net_price"),
        F.avg(F.col("cycle_days").cast("double")).alias("avg_lead_days"))


# ---------------------------------------------------------------- SQL of the same results (tests)

_FULFIL_SQL = """
WITH i AS (SELECT DISTINCT * FROM po_lines),
r AS (SELECT DISTINCT * FROM po_receipts),
t AS (SELECT ebeln, ebelp,
             sum(CASE WHEN shkzg = 'H' THEN -menge ELSE menge END) FILTER (WHERE vgabe = '1') AS received,
             sum(CASE WHEN shkzg = 'H' THEN -menge ELSE menge END) FILTER (WHERE vgabe = '2') AS invoiced,
             max(budat) FILTER (WHERE vgabe = '1' AND bwart = '101') AS last_receipt,
             bool_or(coalesce(bwart IN ('122', '161'), false)) AS rejected
      FROM r GROUP BY ebeln, ebelp)
SELECT i.*, CAST(coalesce(t.received, 0) AS DECIMAL(38,3)) AS rec, CAST(coalesce(t.invoiced, 0) AS DECIMAL(38,3)) AS inv,
       t.last_receipt, coalesce(t.rejected, false) AS rej,
       coalesce(i.elikz, false) OR coalesce(t.received, 0) >= i.menge AS complete
FROM i LEFT JOIN t ON t.ebeln = i.ebeln AND t.ebelp = i.ebelp
"""

PO_FULFILLMENT_SQL = f"""
SELECT ebeln, ebelp, lifnr, matnr, werks, menge AS ordered, rec AS received, inv AS invoiced,
       CAST(greatest(menge - rec, 0) AS DECIMAL(38,3)) AS pending,
       CAST(CASE WHEN complete THEN 0 ELSE greatest(menge - rec, 0) END AS DECIMAL(38,3)) AS open
FROM ({_FULFIL_SQL}) f WHERE loekz IS NULL
"""

PO_HISTORY_SPLIT_SQL = """
SELECT r.ebeln, r.ebelp, r.belnr, r.gjahr, i.lifnr, i.matnr,
       CASE WHEN r.vgabe = '1' THEN 'goods_receipt' ELSE 'invoice_receipt' END AS kind, r.bwart, r.budat,
       CAST(CASE WHEN r.shkzg = 'H' THEN -r.menge ELSE r.menge END AS DECIMAL(14,3)) AS signed_quantity, r.dmbtr
FROM (SELECT DISTINCT * FROM po_receipts) r
JOIN (SELECT DISTINCT ebeln, ebelp, lifnr, matnr FROM po_lines) i ON i.ebeln = r.ebeln AND i.ebelp = r.ebelp
WHERE r.vgabe IN ('1', '2')
"""

_PERF_SQL = f"""
SELECT ebeln, ebelp, lifnr, netpr, peinh,
       CASE WHEN complete THEN CAST(last_receipt - bedat AS INTEGER) END AS cycle_days,
       rej AS rejected,
       CASE WHEN complete THEN last_receipt <= eindt END AS on_time,
       CASE WHEN complete THEN rec * 100 >= menge * (100 - untto)
            AND (coalesce(uebtk, false) OR rec * 100 <= menge * (100 + uebto)) END AS in_full,
       CASE WHEN complete THEN (last_receipt <= eindt) AND (rec * 100 >= menge * (100 - untto)
            AND (coalesce(uebtk, false) OR rec * 100 <= menge * (100 + uebto))) END AS otif,
       CASE WHEN inv > 0 THEN inv = rec END AS invoice_accurate,
       NOT complete AND eindt < DATE '2024-12-31' AS past_due
FROM ({_FULFIL_SQL}) f WHERE loekz IS NULL AND retpo IS NULL
"""

VENDOR_PERFORMANCE_SQL = f"""
SELECT ebeln, ebelp, lifnr, cycle_days, rejected, on_time, in_full, otif, invoice_accurate, past_due
FROM ({_PERF_SQL}) p
"""

VENDOR_SCORECARD_SQL = f"""
SELECT lifnr, count(*) AS n_items, count(*) FILTER (WHERE on_time) AS n_on_time,
       count(*) FILTER (WHERE in_full) AS n_in_full, count(*) FILTER (WHERE otif) AS n_otif,
       count(*) FILTER (WHERE rejected) AS n_rejected, count(*) FILTER (WHERE past_due) AS n_past_due,
       avg(CAST(netpr AS DOUBLE) / peinh) AS avg_net_price, avg(CAST(cycle_days AS DOUBLE)) AS avg_lead_days
FROM ({_PERF_SQL}) p GROUP BY lifnr
"""


# ---------------------------------------------------------------- account assignments and invoices

def allocate_purchases_and_invoice_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item value split over account assignments, reconciled with invoice receipts.

    Account assignments are the assignment numbers seen in the order
    history; each gets the item value in proportion to the quantity received
    against it (an even split when nothing was received).  Invoice receipts
    per assignment are joined with a full outer join so assignments without
    invoices and invoices without a known assignment both stay visible.
    """
    from pyspark.sql.window import Window
    items = _items(spark, data_dir).where(F.col("loekz").isNull())
    value = (F.col("menge") * F.col("netpr") / F.col("peinh")).cast("decimal(38,2)")
    items = items.select(*ITEM, "lifnr", "menge", value.alias("item_value"))
    rec = _receipts(spark, data_dir)
    q = signed("menge")
    assign = rec.groupBy(*ITEM, "zekkn").agg(
        F.coalesce(F.sum(F.when(F.col("vgabe") == "1", q)), F.lit(0)).alias("received"))
    w = Window.partitionBy(*ITEM)
    share = F.when(F.sum("received").over(w) != 0, F.col("received") / F.sum("received").over(w)) \
        .otherwise(F.lit(1.0) / F.count(F.lit(1)).over(w))
    alloc = (items.join(assign, ITEM, "left")
             .withColumn("zekkn", F.coalesce("zekkn", F.lit("01")))
             .withColumn("share", share.cast("double"))
             .withColumn("allocated_value", F.col("item_value").cast("double") * F.col("share")))
    inv = rec.where(F.col("vgabe") == "2").groupBy(*ITEM, "zekkn").agg(
        F.sum(q).cast(D3).alias("invoiced_quantity"),
        F.sum(signed("dmbtr")).cast("decimal(38,2)").alias("invoiced_amount"))
    flow = alloc.join(inv, [*ITEM, "zekkn"], "full")
    return flow.select(*ITEM, "zekkn", "lifnr", "item_value", "share", "allocated_value",
                       F.coalesce("invoiced_quantity", F.lit(0).cast(D3)).alias("invoiced_quantity"),
                       F.coalesce("invoiced_amount", F.lit(0).cast("decimal(38,2)")).alias("invoiced_amount"),
                       (F.coalesce(F.col("allocated_value"), F.lit(0.0))
                        - F.coalesce(F.col("invoiced_amount").cast("double"), F.lit(0.0))).alias("open_value"))
