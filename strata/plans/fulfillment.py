"""Order to cash: what became of every sales order, through deliveries, returns and billing.

Following documents name the order item and the delivery line that they belong
to, so the document flow is one aggregation by these keys and not a chain of
joins: a delivery that was never billed and a bill whose delivery is not in
the extract both stay visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import all_true, on_time, shift_decimals
from strata.operators import currency
from strata.operators.joins import maybe_broadcast
from strata.plans.refdata import DAILY_FX_RATES_SQL, daily_fx_rates
from strata.plans.sales import order_items_current_state
from strata.plans.settings import AS_OF, DEFAULT_CLIENT, TARGET_CURRENCIES
from strata.sources.tables import read_table

DELIVERY, RETURN, INVOICE, CREDIT_MEMO, CANCELLATION = "J", "T", "M", "O", "N"
ITEM = ["mandt", "order", "item"]
_QUANTITY, _AMOUNT = "decimal(38,3)", "decimal(38,3)"


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery and billing lines, repeated ones once."""
    return read_table(spark, data_dir, "sales_documents").dropDuplicates(["mandt", "vbeln", "posnr"])


def _total(kind: Column, value: Column, like: str) -> Column:
    return F.coalesce(F.sum(F.when(kind, value)), F.lit(0)).cast(like)


def document_flow(lines: DataFrame) -> DataFrame:
    """One row per delivery line: its dates and quantity, and what was billed for it.

    ``billed_*`` are invoices less cancelled ones.  A cancellation shows as a
    document of its own, as a flag on the invoice, or as both, and counts once.
    A return delivery has what was credited for it instead.  Lines without a
    delivery quantity are bills whose delivery is not among ``lines``.
    """
    billing = F.col("vbtyp").isin(INVOICE, CREDIT_MEMO, CANCELLATION)
    value = shift_decimals("netwr", "waerk")
    invoice, flagged = F.col("vbtyp") == INVOICE, F.coalesce("fksto", F.lit(False))

    def net(amount: Column, like: str) -> Column:
        cancelled = F.greatest(_total(invoice & flagged, amount, like), _total(F.col("vbtyp") == CANCELLATION, amount, like))
        credited = _total((F.col("vbtyp") == CREDIT_MEMO) & ~flagged, amount, like)
        return (F.greatest(_total(invoice, amount, like) - cancelled, F.lit(0)) + credited).cast(like)

    return lines.groupBy(
        "mandt", F.coalesce("aubel", "vgbel").alias("order"), F.coalesce("aupos", "vgpos").alias("item"),
        F.when(billing, F.col("vgbel")).otherwise(F.col("vbeln")).alias("delivery"),
        F.when(billing, F.col("vgpos")).otherwise(F.col("posnr")).alias("delivery_item"),
    ).agg(
        F.bool_or(F.col("vbtyp").isin(RETURN, CREDIT_MEMO)).alias("is_return"),
        F.max("lfimg").alias("quantity"), F.max("lfdat").alias("planned_date"), F.max("wadat_ist").alias("issue_date"),
        F.max("podat").alias("proof_date"), F.max("lifsk").alias("delivery_block"),
        net(F.col("fkimg"), _QUANTITY).alias("billed_quantity"), net(value, _AMOUNT).alias("billed_value"),
        F.count_if(invoice & ~flagged).alias("n_invoice_lines"), F.max(F.when(invoice, F.col("fkdat"))).alias("last_invoice_date"))


def item_fulfillment(items: DataFrame, flow: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per order item: delivered, returned, billed and pending quantities, and whether it came on time in full.

    Goods count as delivered once issued.  Returned goods need not be delivered
    again, but neither are they billed.  ``on_time_in_full`` is NULL while it can
    still become true, and for rejected items.  A ``one_touch`` item took one
    delivery and one invoice line for all of its quantity.
    """
    sent, back, issued = ~F.col("is_return"), F.col("is_return"), F.col("issue_date").isNotNull()
    done = flow.withColumn("on_time", F.when(sent & F.col("planned_date").isNotNull(), on_time("proof_date", "planned_date", as_of))
                           .otherwise(F.lit(True))).groupBy(*ITEM).agg(
        _total(sent & issued, F.col("quantity"), _QUANTITY).alias("delivered"),
        _total(back & issued, F.col("quantity"), _QUANTITY).alias("returned"),
        _total(sent, F.col("billed_quantity"), _QUANTITY).alias("billed"),
        _total(back, F.col("billed_quantity"), _QUANTITY).alias("credited"),
        (_total(sent, F.col("billed_value"), _AMOUNT) - _total(back, F.col("billed_value"), _AMOUNT)).cast(_AMOUNT).alias("billed_value"),
        F.count_if(sent).alias("n_deliveries"), F.sum("n_invoice_lines").alias("n_invoice_lines"),
        all_true("on_time").alias("on_time"), F.bool_or(F.col("delivery_block").isNotNull()).alias("is_blocked"),
        F.max(F.when(sent, F.col("proof_date"))).alias("last_proof_date"), F.max("last_invoice_date").alias("last_invoice_date"))
    zero = F.lit(0).cast(_QUANTITY)
    joined = items.withColumnsRenamed({"vbeln": "order", "posnr": "item"}).join(done, ITEM, "left").fillna(
        0, ["delivered", "returned", "billed", "credited", "billed_value", "n_deliveries", "n_invoice_lines"]).fillna(False, ["is_blocked"])
    rejected, in_full = F.col("abgru").isNotNull(), F.col("delivered") >= F.col("kwmeng")
    return joined.select(
        *ITEM, "erdat", "waerk", rejected.alias("is_rejected"), F.col("kwmeng").alias("ordered"),
        shift_decimals("netwr", "waerk").alias("ordered_value"), "delivered", "returned", "billed", "credited", "billed_value",
        F.when(rejected, zero).otherwise(F.greatest(F.col("kwmeng") - F.col("delivered"), zero)).cast(_QUANTITY).alias("pending_delivery"),
        F.greatest(F.col("delivered") - F.col("returned") - F.col("billed") + F.col("credited"), zero).cast(_QUANTITY).alias("pending_billing"),
        F.when(~rejected & ~F.col("on_time"), F.lit(False)).when(~rejected & in_full, F.col("on_time")).alias("on_time_in_full"),
        (~rejected & (F.col("n_deliveries") == 1) & (F.col("n_invoice_lines") == 1) & (F.col("billed") == F.col("kwmeng"))).alias("one_touch"),
        "is_blocked", "last_proof_date", "last_invoice_date")


def order_fulfillment(items: DataFrame) -> DataFrame:
    """Order totals of :func:`item_fulfillment`.

    Values are NULL for an order in several currencies.  ``delivery_days`` and
    ``cycle_days`` run from the first order date to the last proof of delivery
    and the last invoice, once nothing is pending.
    """
    quantities = ("ordered", "delivered", "returned", "billed", "credited", "pending_delivery", "pending_billing")
    orders = items.groupBy("mandt", "order").agg(
        F.min("erdat").alias("order_date"), F.count("*").alias("n_items"), F.count_if("is_rejected").alias("n_rejected_items"),
        F.count_if("one_touch").alias("n_one_touch_items"), F.min("waerk").alias("currency"), F.max("waerk").alias("other_currency"),
        *[F.sum(q).cast(_QUANTITY).alias(q) for q in quantities],
        *[F.sum(v).cast(_AMOUNT).alias(v) for v in ("ordered_value", "billed_value")],
        all_true(F.col("is_rejected") | F.col("on_time_in_full")).alias("on_time_in_full"), F.bool_or("is_blocked").alias("is_blocked"),
        F.max("last_proof_date").alias("last_proof_date"), F.max("last_invoice_date").alias("last_invoice_date"))
    single = F.col("currency") == F.col("other_currency")
    complete = F.col("pending_delivery") == 0
    return orders.select(
        "mandt", F.col("order").alias("vbeln"), "order_date", "n_items", "n_rejected_items", "n_one_touch_items", *quantities,
        F.when(single, F.col("currency")).alias("currency"), *[F.when(single, F.col(v)).alias(v) for v in ("ordered_value", "billed_value")],
        F.when(F.col("n_rejected_items") < F.col("n_items"), F.col("on_time_in_full")).alias("on_time_in_full"), "is_blocked",
        F.when(complete, F.datediff("last_proof_date", "order_date")).alias("delivery_days"),
        F.when(complete & (F.col("pending_billing") == 0), F.datediff("last_invoice_date", "order_date")).alias("cycle_days"))


def order_to_cash(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Delivered, billed and pending quantities, on time in full, and cycle days per sales order."""
    flow = document_flow(document_lines(spark, data_dir))
    return order_fulfillment(item_fulfillment(order_items_current_state(spark, data_dir), flow, as_of))


def delivery_performance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per delivery line: on time, days late, returned, blocked, and the quantity that still has to be billed.

    ``on_time`` is NULL while the planned date is ahead and nothing arrived.  Days
    late count to the proof of delivery, or to ``as_of`` without one.
    """
    flow = document_flow(document_lines(spark, data_dir)).where("quantity IS NOT NULL")
    until = F.coalesce("proof_date", F.lit(as_of).cast("date"))
    unbilled = F.when(F.col("issue_date").isNotNull(), F.greatest(F.col("quantity") - F.col("billed_quantity"), F.lit(0))).otherwise(F.lit(0))
    return flow.select(
        "mandt", "delivery", "delivery_item", "order", "item", "is_return", "quantity", "planned_date", "issue_date", "proof_date",
        F.when(F.col("planned_date").isNotNull(), on_time("proof_date", "planned_date", as_of)).alias("on_time"),
        F.greatest(F.datediff(until, "planned_date"), F.lit(0)).alias("days_late"), F.col("delivery_block").isNotNull().alias("is_blocked"),
        "billed_quantity", unbilled.cast(_QUANTITY).alias("unbilled_quantity"))


def invoices_daily(spark: SparkSession, data_dir: str, targets=tuple(TARGET_CURRENCIES), client: str = DEFAULT_CLIENT) -> DataFrame:
    """Invoices per day and customer: counts, and list, net, discount and tax totals in each target currency.

    A missing customer is ``-1``.  Lines without a rate count, but add nothing to
    the totals, and set ``incomplete_conversion``.
    """
    lines = document_lines(spark, data_dir).where(F.col("vbtyp") == INVOICE)
    amounts = {"list": shift_decimals("kzwi1", "waerk"), "net": shift_decimals("netwr", "waerk"), "tax": shift_decimals("mwsbp", "waerk")}
    amounts["discount"] = amounts["list"] - amounts["net"]
    rates = maybe_broadcast(currency.rates_by_currency(daily_fx_rates(spark, data_dir), list(targets), client))
    priced = lines.join(rates, (F.col("waerk") == F.col("fcurr")) & (F.col("fkdat") == F.col("date")), "left")

    def totals(target: str) -> Column:
        rate = currency.rate_into(target, "waerk")
        return F.struct(F.lit(target).alias("target_currency"),
                        *[F.sum(amounts[a].cast("double") * rate).alias(f"total_{a}") for a in ("list", "net", "discount", "tax")],
                        F.bool_or(rate.isNull()).alias("incomplete_conversion"))

    daily = priced.groupBy("fkdat", F.coalesce("kunag", F.lit("-1")).alias("kunag")).agg(
        F.count_distinct("mandt", "vbeln").alias("n_invoices"), F.count("*").alias("n_lines"), F.array(*[totals(t) for t in targets]).alias("totals"))
    return daily.select("*", F.inline("totals")).select(
        "fkdat", "kunag", "target_currency", "n_invoices", "n_lines", "total_list", "total_net", "total_discount", "total_tax",
        "incomplete_conversion")


INVOICES_DAILY_SQL = f"""
WITH l AS (
  SELECT DISTINCT mandt, vbeln, posnr, fkdat, coalesce(kunag, '-1') AS kunag, waerk, kzwi1, netwr, mwsbp,
         CASE waerk WHEN 'JPY' THEN 100 WHEN 'KWD' THEN 0.1 ELSE 1 END AS shift
  FROM sales_documents WHERE vbtyp = 'M'),
r AS (SELECT fcurr, tcurr, date, rate FROM ({DAILY_FX_RATES_SQL}) d WHERE mandt = '100' AND kurst = 'M' AND fcurr <> tcurr),
p AS (
  SELECT l.*, t AS target_currency, CASE WHEN waerk = t THEN 1.0 ELSE rate END * shift AS factor
  FROM l CROSS JOIN (VALUES ('EUR'), ('USD')) c(t) LEFT JOIN r ON fcurr = waerk AND tcurr = t AND date = fkdat)
SELECT fkdat, kunag, target_currency, count(DISTINCT (mandt, vbeln)) AS n_invoices, count(*) AS n_lines,
       sum(kzwi1 * factor) AS total_list, sum(netwr * factor) AS total_net, sum((kzwi1 - netwr) * factor) AS total_discount,
       sum(mwsbp * factor) AS total_tax, bool_or(factor IS NULL) AS incomplete_conversion
FROM p GROUP BY ALL
"""
