"""Sales, billing, invoice and master-data documents from supplied extracts.

Each function takes extract DataFrames with the columns named in its
docstring.  Children are aggregated before they meet their parents, so a
document with many lines or conditions never multiplies its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import safe_div, sunday_week_start
from strata.operators.joins import maybe_broadcast

# Pricing condition types: list price, discounts, intercompany price.
LIST_PRICE_TYPES = ("PR00",)
DISCOUNT_TYPES = ("K004", "K005", "K007", "RA01")
INTERCOMPANY_TYPES = ("PI01",)
REBATE_TYPES = ("BO01", "BO02", "BO03")
# Delivery and billing status codes.
STATUS_TEXTS = {"A": "Not yet processed", "B": "Partially processed", "C": "Completely processed"}
RETURN_DELIVERY = "T"


def pricing_summary(conditions: DataFrame) -> DataFrame:
    """Per order item (vbeln, posnr): list price, discount, adjusted and intercompany price.

    ``conditions`` has (vbeln, posnr, kschl condition type, kwert value).
    """
    def total(types):
        return F.coalesce(F.sum(F.when(F.col("kschl").isin(*types), F.col("kwert"))), F.lit(0))

    agg = conditions.groupBy("vbeln", "posnr").agg(
        total(LIST_PRICE_TYPES).alias("list_price"), total(DISCOUNT_TYPES).alias("discount"),
        total(INTERCOMPANY_TYPES).alias("intercompany_price"))
    return agg.withColumn("adjusted_price", F.col("list_price") + F.col("discount"))


def _status(c: str):
    expr = None
    for code, text in STATUS_TEXTS.items():
        expr = F.when(F.col(c) == code, text) if expr is None else expr.when(F.col(c) == code, text)
    return expr


def deliveries(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Delivery items with header data; returns flagged with value, weight and volume negated.

    ``headers``: (vbeln, vbtyp, wadat planned goods issue, wadat_ist actual,
    gbstk status, netwr, brgew, volum); ``items``: (vbeln, posnr, matnr, lfimg).
    Delay is planned minus actual goods issue in days.
    """
    ret = F.col("vbtyp") == RETURN_DELIVERY
    sign = F.when(ret, F.lit(-1)).otherwise(F.lit(1))
    h = headers.select("vbeln", ret.alias("is_return"), (F.col("netwr") * sign).alias("header_value"),
                       (F.col("brgew") * sign).alias("gross_weight"), (F.col("volum") * sign).alias("volume"),
                       F.datediff("wadat", "wadat_ist").alias("delay_days"), "wadat", "wadat_ist",
                       _status("gbstk").alias("status"))
    return items.join(h, "vbeln", "inner")


def billing(headers: DataFrame, items: DataFrame, conditions: DataFrame) -> DataFrame:
    """Billing lines with rebate amounts and line counts per year, month and Sunday week.

    ``headers``: (vbeln, fkdat); ``items``: (vbeln, posnr, netwr, fkimg);
    ``conditions``: (vbeln, posnr, kschl, kwert).
    """
    rebates = conditions.where(F.col("kschl").isin(*REBATE_TYPES)).groupBy("vbeln", "posnr").agg(
        F.sum("kwert").alias("rebate"))
    lines = items.join(headers, "vbeln", "inner").join(rebates, ["vbeln", "posnr"], "left").withColumn(
        "rebate", F.coalesce("rebate", F.lit(0)))
    lines = (lines.withColumn("year", F.year("fkdat")).withColumn("month", F.month("fkdat"))
             .withColumn("week_start", sunday_week_start("fkdat")))
    counts_m = lines.groupBy("year", "month").agg(F.count(F.lit(1)).alias("lines_in_month"))
    counts_w = lines.groupBy("week_start").agg(F.count(F.lit(1)).alias("lines_in_week"))
    counts_y = lines.groupBy("year").agg(F.count(F.lit(1)).alias("lines_in_year"))
    return (lines.join(maybe_broadcast(counts_y), "year").join(maybe_broadcast(counts_m), ["year", "month"])
            .join(maybe_broadcast(counts_w), "week_start"))


def invoices(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoice lines with their tax lines rolled in, the latest ledger date and totals.

    ``lines``: (invoice_id, line_id, line_type, link_to_line_id, quantity,
    unit_list_price, unit_selling_price, amount, gl_date, is_intercompany).
    """
    tax = (lines.where(F.col("line_type") == "TAX")
           .groupBy("invoice_id", F.col("link_to_line_id").alias("line_id"))
           .agg(F.sum("amount").alias("tax_amount"), F.max("gl_date").alias("__tax_gl")))
    base = lines.where(F.col("line_type") != "TAX").join(tax, ["invoice_id", "line_id"], "left")
    z = F.lit(0)
    out = base.select(
        "invoice_id", "line_id", "quantity",
        (F.col("quantity") * F.col("unit_list_price")).alias("list_amount"),
        (F.col("quantity") * F.col("unit_selling_price")).alias("selling_amount"),
        (F.col("quantity") * (F.col("unit_list_price") - F.col("unit_selling_price"))).alias("discount_amount"),
        F.col("amount").alias("revenue"), F.coalesce("tax_amount", z).alias("tax_amount"),
        F.greatest("gl_date", "__tax_gl").alias("ledger_date"),
        F.when(F.col("is_intercompany"), F.col("amount")).otherwise(z).alias("intercompany_amount"))
    return out.join(headers, "invoice_id", "inner")


def item_master(items: DataFrame, texts: DataFrame, categories: DataFrame) -> DataFrame:
    """Items with sorted arrays of (language, description) and (category set, category)."""
    t = texts.groupBy("item_id").agg(F.sort_array(F.collect_set(F.struct("language", "description")))
                                     .alias("descriptions"))
    c = categories.groupBy("item_id").agg(F.sort_array(F.collect_set(F.struct("category_set", "category")))
                                          .alias("categories"))
    return items.join(t, "item_id", "left").join(c, "item_id", "left")


def bill_of_materials(headers: DataFrame, items: DataFrame, materials: DataFrame) -> DataFrame:
    """Single-level component list: BOM header, its items and the component texts."""
    comp = materials.select(F.col("matnr").alias("component"), F.col("maktx").alias("component_text"))
    return (headers.join(items, ["stlnr", "stlal"], "inner")
            .join(comp, "component", "left"))


def production_orders(orders: DataFrame, statuses: DataFrame, status_texts: DataFrame) -> DataFrame:
    """Production orders with their active statuses as a sorted text array."""
    s = statuses.where(F.col("inact").isNull()).join(status_texts, "stat", "left")
    agg = s.groupBy("aufnr").agg(F.array_sort(F.collect_set("txt04")).alias("statuses"))
    return orders.join(agg, "aufnr", "left")
