"""Finance reports over accounting document lines.

Amounts are exact decimals, always positive in the extract; the sign comes
from the debit/credit indicator (``H`` negative).  Line-level reports keep the
line grain; period reports aggregate with partial aggregation first, so the
company holding most lines is combined map-side.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.columns import safe_div, shift_decimals, signed
from strata.functions.terms import baseline_date, discount1_date, discount2_date, net_due_date
from strata.operators import currency
from strata.operators.dense import densify_running
from strata.operators.joins import maybe_broadcast
from strata.plans.refdata import daily_fx_rates
from strata.plans.settings import AS_OF, SPAN_END, SPAN_START, TARGET_CURRENCIES
from strata.session import run_dir
from strata.sources.schemas import DDL
from strata.sources.sinks import LoadRejected, VersionedTable, duplicate_keys, materialize, require_empty
from strata.sources.tables import read_table

LINE_KEY = ["mandt", "bukrs", "gjahr", "belnr", "buzei"]
DOC_KEY = ["mandt", "bukrs", "gjahr", "belnr"]
LEDGER_GROUP = ["bukrs", "rldnr", "kostl", "hkont", "prctr", "hwaer"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_lines")


def _distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).dropDuplicates()


# ---------------------------------------------------------------- loading

def journal_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line keys occurring more than once, with row and distinct-row counts."""
    return duplicate_keys(_lines(spark, data_dir), LINE_KEY)


def load_journal_lines(lines: DataFrame, target_root: str) -> DataFrame:
    """Load lines into the clean table: repeats removed, conflicting keys rejected.

    Exact repeats are kept once.  Two different rows sharing a key reject the
    whole load before anything is written.  The table is written as a new
    version partitioned by company and posting month, replacing the previous
    version atomically; the committed version is returned with the extract's
    columns.
    """
    spark = lines.sparkSession
    conflicts = duplicate_keys(lines, LINE_KEY).where(F.col("n_distinct") > 1)
    require_empty(conflicts, "journal lines: different rows share a line key")
    clean = lines.dropDuplicates().withColumn("posting_month", F.trunc("budat", "month"))
    table = VersionedTable(spark, target_root)
    table.write(clean, partition_by=["bukrs", "posting_month"])
    schema = f"{DDL['journal_lines']}, posting_month DATE"
    return table.read(schema=schema).select(*lines.columns)


def journal_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated ledger lines, written partitioned by company and month."""
    return load_journal_lines(_lines(spark, data_dir), run_dir(spark, "journal_lines"))


def ledger_by_account(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Ledger lines written for reports on single accounts: one partition per posting month, clustered by account.

    Each file holds its own range of accounts and days, so a report that filters
    by them skips the others.
    """
    root = target_root or run_dir(spark, "ledger_by_account")
    materialize(_distinct_lines(spark, data_dir), root, partition="budat", grain="month", cluster=["hkont", "budat"])
    return VersionedTable(spark, root).read(schema=f"{DDL['journal_lines']}, budat_month DATE")


def ledger_row_policy_extract(spark: SparkSession, data_dir: str,
                              reader: str = "eu_finance") -> DataFrame:
    """Ledger lines visible to ``reader`` under the row policies."""
    from strata.operators.governance import LEDGER_POLICIES, filter_rows
    cols = ["mandt", "bukrs", "gjahr", "belnr", "buzei", "koart", "shkzg", "hkont", "dmbtr", "budat"]
    return filter_rows(_lines(spark, data_dir), LEDGER_POLICIES, reader).select(*cols)


# ---------------------------------------------------------------- documents

def journal_decimal_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with decimal-corrected signed amounts and posting date parts."""
    lines = _lines(spark, data_dir)
    return lines.select(
        *LINE_KEY, "waers", "hwaer",
        signed(shift_decimals("wrbtr", "waers")).alias("amount_doc"),
        signed(shift_decimals("dmbtr", "hwaer")).alias("amount_local"),
        F.year("budat").alias("posting_year"), F.month("budat").alias("posting_month"),
        F.quarter("budat").alias("posting_quarter"))


def convert_journal_amounts(spark: SparkSession, data_dir: str,
                            targets=tuple(TARGET_CURRENCIES)) -> DataFrame:
    """Each line's local amount in every target currency at its posting date."""
    lines = _lines(spark, data_dir).select(
        *LINE_KEY, "budat", "hwaer", signed(shift_decimals("dmbtr", "hwaer")).alias("amount_local"))
    conv = currency.convert(lines, daily_fx_rates(spark, data_dir), "amount_local", "hwaer",
                            "budat", list(targets), mandt="mandt")
    return conv.select(*LINE_KEY, "budat", "hwaer", "target_currency", "amount_local",
                       "converted", "conversion_missing")


def accounting_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with document line counts, corrected amounts and periods.

    Periods follow the calendar variant (fiscal year = calendar year, period
    = month).  Lines per document come from a window over the document key:
    documents are small groups.
    """
    lines = _distinct_lines(spark, data_dir)
    w = Window.partitionBy(*DOC_KEY)
    return lines.select(
        *LINE_KEY, "blart", "koart", "shkzg", "hkont", "kunnr", "lifnr", "budat",
        F.count(F.lit(1)).over(w).alias("n_doc_lines"),
        signed(shift_decimals("dmbtr", "hwaer")).alias("amount_local"),
        signed(shift_decimals("wrbtr", "waers")).alias("amount_doc"),
        F.year("budat").alias("fiscal_year"), F.month("budat").alias("fiscal_period"))


# ---------------------------------------------------------------- receivables

def due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net due date and both cash discount dates of customer and vendor lines."""
    lines = _distinct_lines(spark, data_dir).where(F.col("koart").isin("D", "K"))
    return lines.select(*LINE_KEY, "koart", baseline_date().alias("baseline_date"),
                        net_due_date().alias("net_due_date"),
                        discount1_date().alias("discount1_date"),
                        discount2_date().alias("discount2_date"))


def open_and_cleared_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines marked open or cleared by the presence of a clearing document."""
    lines = _distinct_lines(spark, data_dir).where(F.col("koart") == "D")
    return lines.select(*LINE_KEY, "kunnr", "budat", "augbl", "augdt",
                        signed("dmbtr").cast("decimal(16,2)").alias("amount"),
                        F.when(F.col("augbl").isNotNull(), "cleared").otherwise("open").alias("status"))


def _receivable_lines(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    asof = F.lit(as_of).cast("date")
    lines = _distinct_lines(spark, data_dir).where((F.col("koart") == "D") & (F.col("budat") <= asof))
    due = F.col("net_due_date")
    is_open = F.col("augdt").isNull() | (F.col("augdt") > asof)
    zero = F.lit(0).cast("decimal(16,2)")
    amt = F.col("amount")
    return (lines.withColumn("net_due_date", net_due_date())
            .withColumn("amount", signed("dmbtr").cast("decimal(16,2)"))
            .withColumn("is_open", is_open)
            .withColumn("open_not_due", F.when(is_open & (due > asof), amt).otherwise(zero))
            .withColumn("open_overdue", F.when(is_open & (due < asof), amt).otherwise(zero))
            .withColumn("cleared_late", F.when(~is_open & (F.col("augdt") > due), amt).otherwise(zero))
            .withColumn("cleared_on_time", F.when(~is_open & (F.col("augdt") <= due), amt).otherwise(zero))
            .withColumn("days_in_arrears", F.when(is_open, F.datediff(asof, due))
                        .otherwise(F.datediff("augdt", due)))
            .withColumn("doubtful", is_open & (F.datediff(asof, due) > 90)))


def receivables_aging(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per customer line: open not due, overdue, cleared late or on time, doubtful.

    An item due exactly on ``as_of`` is in neither open bucket.  Arrears are
    counted as ``as_of - due`` (positive when late).
    """
    return _receivable_lines(spark, data_dir, as_of).select(
        *LINE_KEY, "kunnr", "net_due_date", "amount", "open_not_due", "open_overdue",
        "cleared_late", "cleared_on_time", "days_in_arrears", "doubtful")


def payments_aging_daily(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily customer payment status per company, customer and posting day."""
    asof = F.lit(as_of).cast("date")
    lines = _receivable_lines(spark, data_dir, as_of).where(F.col("shkzg") == "S")
    due = F.col("net_due_date")
    overdue_days = F.when(F.col("is_open"), F.datediff(asof, due))
    zero = F.lit(0).cast("decimal(38,2)")
    amt = F.col("amount").cast("decimal(38,2)")
    return (lines.groupBy("bukrs", "kunnr", "budat")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.sum(F.when(F.col("is_open"), amt).otherwise(zero)).cast("decimal(38,2)").alias("open_amount"),
                 F.sum(F.when(F.col("is_open") & (due < asof), amt).otherwise(zero))
                 .cast("decimal(38,2)").alias("overdue_amount"),
                 F.sum(F.when(overdue_days > 90, amt).otherwise(zero)).cast("decimal(38,2)")
                 .alias("doubtful_amount"),
                 F.count_if(~F.col("is_open") & (F.col("augdt") > due)).alias("n_closed_late"),
                 F.avg(F.when(~F.col("is_open"), F.datediff("augdt", "budat"))).alias("avg_days_to_payment")))


def overdue_receivables_by_customer(spark: SparkSession, data_dir: str, as_of=AS_OF,
                                    targets=tuple(TARGET_CURRENCIES)) -> DataFrame:
    """Overdue and doubtful open receivables per company and customer in each target currency.

    Lines are aged, summed per company, customer and currency first, then
    converted at the ``as_of`` rate, so the rate join sees one row per
    customer and currency.  Local amounts are given as stored; converted ones
    are corrected for the currency's decimals.
    """
    aged = _receivable_lines(spark, data_dir, as_of)
    per = aged.groupBy("mandt", "bukrs", "kunnr", "hwaer").agg(
        F.sum("open_overdue").cast("decimal(38,2)").alias("overdue_local"),
        F.sum(F.when(F.col("doubtful"), F.col("amount"))).cast("decimal(38,2)").alias("doubtful_local"),
        F.count_if(F.col("open_overdue") != 0).alias("n_overdue_items"))
    per = per.withColumn("__date", F.lit(as_of).cast("date")).withColumn("__one", F.lit(1.0))
    conv = currency.convert(per, daily_fx_rates(spark, data_dir), "__one", "hwaer", "__date",
                            list(targets), mandt="mandt", out="fx_rate")
    return conv.select("bukrs", "kunnr", "hwaer", "target_currency", "n_overdue_items", "overdue_local",
                       "doubtful_local",
                       (shift_decimals("overdue_local", "hwaer", precision=38).cast("double") * F.col("fx_rate"))
                       .alias("overdue"),
                       (F.coalesce(shift_decimals("doubtful_local", "hwaer", precision=38), F.lit(0)).cast("double")
                        * F.col("fx_rate"))
                       .alias("doubtful"),
                       "conversion_missing")


INVOICE_TYPE, PAYMENT_TYPE = "RV", "DZ"


def applied_payments(lines: DataFrame) -> DataFrame:
    """Per payment document: cash received, and the customer invoices that it cleared.

    ``lines`` are customer lines with a signed ``amount``.  Payment lines carry
    the payment's number as their own, invoice lines as the clearing document,
    so both meet under one key in a single aggregation and neither multiplies
    the other.  Clearing documents that are no payments drop out.
    """
    paid, cleared = F.col("blart") == PAYMENT_TYPE, F.col("blart") == INVOICE_TYPE
    total = "decimal(38,3)"
    per_payment = lines.where(paid | (cleared & F.col("augbl").isNotNull())).groupBy(
        "mandt", "bukrs", F.when(paid, F.col("belnr")).otherwise(F.col("augbl")).alias("belnr"), "hwaer").agg(
        F.count_if(paid).alias("n_payment_lines"), F.sum(F.when(paid, -F.col("amount"))).cast(total).alias("received"),
        F.count_distinct(F.when(cleared, F.struct("gjahr", "belnr"))).alias("n_invoices"),
        F.coalesce(F.sum(F.when(cleared, F.col("amount"))), F.lit(0)).cast(total).alias("applied"),
        F.min(F.when(cleared, F.col("budat"))).alias("first_invoice_date"))
    return per_payment.where("n_payment_lines > 0").select(
        "mandt", "bukrs", "belnr", "hwaer", "received", "n_invoices", "applied",
        (F.col("received") - F.col("applied")).cast(total).alias("unapplied"), "first_invoice_date")


def applied_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, applied and unapplied cash per customer payment."""
    lines = _lines(spark, data_dir).where((F.col("koart") == "D") & F.col("blart").isin(INVOICE_TYPE, PAYMENT_TYPE)).select(
        *LINE_KEY, "blart", "hwaer", "budat", "augbl", signed(shift_decimals("dmbtr", "hwaer")).alias("amount"))
    return applied_payments(lines.distinct())


# ---------------------------------------------------------------- payables

def payables_turnover(spark: SparkSession, data_dir: str, start=SPAN_START,
                      end=SPAN_END) -> DataFrame:
    """Monthly vendor invoice purchases over the mean of opening and closing open invoices.

    Closing open invoices of a month are the invoices posted by its last day
    and not cleared by then.  Rather than joining every invoice to every
    month, each invoice contributes +amount from its posting month and
    -amount from its clearing month; a running sum over months gives the
    open balance.  Months are a dense grid per company.
    """
    inv = _distinct_lines(spark, data_dir).where(
        (F.col("koart") == "K") & (F.col("blart") == "KR"))
    companies = _distinct_lines(spark, data_dir).select("bukrs", "hwaer").distinct()
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    months = F.sequence(F.lit(start_d), F.lit(end_d), F.expr("INTERVAL 1 MONTH"))
    grid = companies.select("bukrs", "hwaer", F.explode(months).alias("month_start"))
    credits = inv.where(F.col("shkzg") == "H")
    amt = F.col("dmbtr").cast("decimal(38,2)")
    opened = credits.select("bukrs", "hwaer", F.trunc("budat", "month").alias("month_start"),
                            amt.alias("purchase"), amt.alias("delta"))
    cleared = credits.where(F.col("augdt").isNotNull()).select(
        "bukrs", "hwaer", F.trunc(F.greatest("augdt", "budat"), "month").alias("month_start"),
        F.lit(0).cast("decimal(38,2)").alias("purchase"), (-amt).alias("delta"))
    # An invoice cleared within its posting month (or, oddly, before it was
    # posted) is never open at a month end: the two deltas cancel.
    moves = opened.unionByName(cleared).groupBy("bukrs", "hwaer", "month_start").agg(
        F.sum("purchase").alias("purchases"), F.sum("delta").alias("delta"))
    w = Window.partitionBy("bukrs", "hwaer").orderBy("month_start")
    before = moves.where(F.col("month_start") < F.lit(start_d)).groupBy("bukrs", "hwaer").agg(
        F.sum("delta").alias("carried"))
    z = F.lit(0).cast("decimal(38,2)")
    series = (grid.join(moves, ["bukrs", "hwaer", "month_start"], "left")
              .join(maybe_broadcast(before), ["bukrs", "hwaer"], "left")
              .withColumn("closing_open", (F.coalesce("carried", z)
                                           + F.sum(F.coalesce("delta", z)).over(
                                               w.rowsBetween(Window.unboundedPreceding, 0)))
                          .cast("decimal(38,2)")))
    series = series.withColumn(
        "opening_open", F.coalesce(F.lag("closing_open").over(w), z).cast("decimal(38,2)"))
    mean = (F.col("opening_open") + F.col("closing_open")).cast("double") / 2
    return series.select(
        "bukrs", "hwaer", "month_start",
        F.coalesce("purchases", z).cast("decimal(38,2)").alias("purchases"),
        "opening_open", "closing_open",
        F.when(mean != 0, F.coalesce("purchases", z).cast("double") / mean).alias("turnover"))


def cash_discount_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash discount available on vendor invoices cleared before the first discount date."""
    inv = _distinct_lines(spark, data_dir).where(
        (F.col("koart") == "K") & (F.col("shkzg") == "H") & F.col("augdt").isNotNull()
        & (F.col("zbd1p") > 0))
    eligible = F.col("augdt") < discount1_date()
    available = F.col("dmbtr") * F.col("zbd1p") * F.lit(Decimal("0.01"))
    return (inv.groupBy("bukrs", "lifnr", "hwaer")
            .agg(F.count(F.lit(1)).alias("n_invoices"),
                 F.count_if(eligible).alias("n_eligible"),
                 F.coalesce(F.sum(F.when(eligible, available)),
                            F.lit(0).cast("decimal(38,5)")).cast("decimal(38,5)")
                 .alias("discount_available"))
            .withColumn("utilization", F.col("n_eligible") / F.col("n_invoices")))


# ---------------------------------------------------------------- ledger

def ledger_amounts(lines: DataFrame) -> DataFrame:
    """Non-reversed lines with a signed amount and calendar period."""
    return (lines.where(~F.coalesce(F.col("xtruerev"), F.lit(False)))
            .withColumn("amount", signed("dmbtr"))
            .withColumn("fiscal_year", F.year("budat"))
            .withColumn("fiscal_period", F.month("budat")))


def period_ledger_of(lines: DataFrame) -> DataFrame:
    return (ledger_amounts(lines)
            .groupBy(*LEDGER_GROUP, "fiscal_year", "fiscal_period")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("amount"),
                 F.count(F.lit(1)).alias("n_lines")))


def period_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-reversed postings summed per company, ledger, cost center, account,
    profit center, currency and period."""
    return period_ledger_of(_lines(spark, data_dir))


def write_period_ledger(lines: DataFrame, path: str) -> None:
    """Write the period ledger partitioned by period.

    Only the periods present in ``lines`` are replaced, so an incremental run
    over the lines of some periods leaves the others untouched.
    """
    from strata.sources.sinks import write_partitioned
    write_partitioned(period_ledger_of(lines), path, ["fiscal_year", "fiscal_period"])


def densify_ledger(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Every account combination in every period from its first, with cumulative sums.

    Company periods in which no amount of the company is non-zero are dropped.
    """
    ledger = period_ledger(spark, data_dir)
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    idx = F.col("fiscal_year") * 12 + F.col("fiscal_period") - 1
    lo, hi = start_d.year * 12 + start_d.month - 1, end_d.year * 12 + end_d.month - 1
    ledger = ledger.withColumn("__m", idx).where(F.col("__m").between(lo, hi))
    dense = densify_running(ledger, LEDGER_GROUP, "__m", hi, {"amount": "cumulative_amount"})
    active = (ledger.where(F.col("amount") != 0).select("bukrs", "__m").distinct())
    dense = dense.join(maybe_broadcast(active), ["bukrs", "__m"], "left_semi")
    return dense.select(
        *LEDGER_GROUP,
        (F.floor(F.col("__m") / 12)).cast("int").alias("fiscal_year"),
        (F.col("__m") % 12 + 1).cast("int").alias("fiscal_period"),
        F.col("amount").cast("decimal(38,2)").alias("amount"),
        F.col("cumulative_amount").cast("decimal(38,2)").alias("cumulative_amount"))


# Account classes of the profit summary by G/L account prefix.
PROFIT_CLASSES = {"revenue": "00040", "cogs": "00050", "expenses": "00060", "other_income": "00070"}


def profit_summary(spark: SparkSession, data_dir: str, ledger_id: str = "0L") -> DataFrame:
    """Gross and net profit per company, currency and month from account classes.

    One conditional aggregation replaces joining four per-class aggregates;
    a period needs at least one revenue row.
    """
    ledger = period_ledger(spark, data_dir).where(F.col("rldnr") == ledger_id)
    z = F.lit(0).cast("decimal(38,2)")

    def part(prefix):
        return F.coalesce(F.sum(F.when(F.col("hkont").startswith(prefix), F.col("amount"))), z)

    agg = ledger.groupBy("bukrs", "hwaer", "fiscal_year", "fiscal_period").agg(
        (-part(PROFIT_CLASSES["revenue"])).alias("revenue"),
        part(PROFIT_CLASSES["cogs"]).alias("cogs"),
        part(PROFIT_CLASSES["expenses"]).alias("expenses"),
        (-part(PROFIT_CLASSES["other_income"])).alias("other_income"),
        F.count_if(F.col("hkont").startswith(PROFIT_CLASSES["revenue"])).alias("__n_rev"))
    out = agg.where(F.col("__n_rev") > 0)
    d = "decimal(38,2)"
    return out.select(
        "bukrs", "hwaer", F.col("fiscal_year").cast("int"), F.col("fiscal_period").cast("int"),
        F.col("revenue").cast(d), F.col("cogs").cast(d), F.col("expenses").cast(d),
        F.col("other_income").cast(d),
        (F.col("revenue") - F.col("cogs")).cast(d).alias("gross_profit"),
        (F.col("revenue") - F.col("cogs") - F.col("expenses") + F.col("other_income")).cast(d)
        .alias("net_profit"))


# ---------------------------------------------------------------- SQL of the same results (tests)

def _shift_sql(x: str, cur: str) -> str:
    return (f"CASE {cur} WHEN 'JPY' THEN CAST({x} * 100 AS DECIMAL(20,3)) "
            f"WHEN 'KWD' THEN CAST({x} * 0.1 AS DECIMAL(20,3)) ELSE CAST({x} AS DECIMAL(20,3)) END")


def _signed_sql(x: str) -> str:
    return f"CASE WHEN shkzg = 'H' THEN -({x}) ELSE {x} END"


_KEY = "mandt, bukrs, gjahr, belnr, buzei"

JOURNAL_KEY_CHECK_SQL = f"""
WITH r AS (SELECT *, count(*) AS _n FROM journal_lines GROUP BY ALL)
SELECT {_KEY}, CAST(sum(_n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM r GROUP BY {_KEY} HAVING sum(_n) > 1
"""

JOURNAL_LINES_LOAD_SQL = "SELECT DISTINCT * FROM journal_lines"

LEDGER_ROW_POLICY_EXTRACT_SQL = """
SELECT mandt, bukrs, gjahr, belnr, buzei, koart, shkzg, hkont, dmbtr, budat
FROM journal_lines WHERE bukrs IN ('1000', '3000')
"""

JOURNAL_DECIMAL_FIX_SQL = f"""
SELECT {_KEY}, waers, hwaer,
       {_signed_sql(_shift_sql('wrbtr', 'waers'))} AS amount_doc,
       {_signed_sql(_shift_sql('dmbtr', 'hwaer'))} AS amount_local,
       year(budat) AS posting_year, month(budat) AS posting_month, quarter(budat) AS posting_quarter
FROM journal_lines
"""

CONVERT_JOURNAL_AMOUNTS_SQL = None  # set below, needs the daily rate SQL

ACCOUNTING_DOCUMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM journal_lines)
SELECT {_KEY}, blart, koart, shkzg, hkont, kunnr, lifnr, budat,
       count(*) OVER (PARTITION BY mandt, bukrs, gjahr, belnr) AS n_doc_lines,
       {_signed_sql(_shift_sql('dmbtr', 'hwaer'))} AS amount_local,
       {_signed_sql(_shift_sql('wrbtr', 'waers'))} AS amount_doc,
       year(budat) AS fiscal_year, month(budat) AS fiscal_period
FROM d
"""

_TERMS_SQL = """
SELECT *, CASE WHEN koart = 'D' AND shkzg = 'H' AND rebzg IS NULL THEN base
               ELSE CAST(base + CASE WHEN d3 <> 0 THEN d3 WHEN d2 <> 0 THEN d2 ELSE d1 END AS DATE) END AS net
FROM (SELECT *, coalesce(zfbdt, bldat) AS base, coalesce(CAST(zbd1t AS INTEGER), 0) AS d1,
             coalesce(CAST(zbd2t AS INTEGER), 0) AS d2, coalesce(CAST(zbd3t AS INTEGER), 0) AS d3
      FROM (SELECT DISTINCT * FROM journal_lines) j) t
"""

DUE_DATES_SQL = f"""
SELECT {_KEY}, koart, base AS baseline_date, net AS net_due_date,
       CASE WHEN d2 <> 0 OR d3 <> 0 THEN CAST(base + d1 AS DATE) ELSE net END AS discount1_date,
       CASE WHEN d3 <> 0 THEN CAST(base + d2 AS DATE) ELSE net END AS discount2_date
FROM ({_TERMS_SQL}) x WHERE koart IN ('D', 'K')
"""

OPEN_AND_CLEARED_ITEMS_SQL = f"""
SELECT {_KEY}, kunnr, budat, augbl, augdt,
       CAST({_signed_sql('dmbtr')} AS DECIMAL(16,2)) AS amount,
       CASE WHEN augbl IS NOT NULL THEN 'cleared' ELSE 'open' END AS status
FROM (SELECT DISTINCT * FROM journal_lines) d WHERE koart = 'D'
"""

_AS_OF = "DATE '2024-12-31'"
_RECEIVABLES_SQL = f"""
SELECT *, CAST({_signed_sql('dmbtr')} AS DECIMAL(16,2)) AS amount,
       (augdt IS NULL OR augdt > {_AS_OF}) AS is_open
FROM ({_TERMS_SQL}) x WHERE koart = 'D' AND budat <= {_AS_OF}
"""

RECEIVABLES_AGING_SQL = f"""
SELECT {_KEY}, kunnr, net AS net_due_date, amount,
       CAST(CASE WHEN is_open AND net > {_AS_OF} THEN amount ELSE 0 END AS DECIMAL(16,2)) AS open_not_due,
       CAST(CASE WHEN is_open AND net < {_AS_OF} THEN amount ELSE 0 END AS DECIMAL(16,2)) AS open_overdue,
       CAST(CASE WHEN NOT is_open AND augdt > net THEN amount ELSE 0 END AS DECIMAL(16,2)) AS cleared_late,
       CAST(CASE WHEN NOT is_open AND augdt <= net THEN amount ELSE 0 END AS DECIMAL(16,2)) AS cleared_on_time,
       CAST(CASE WHEN is_open THEN {_AS_OF} - net ELSE augdt - net END AS INTEGER) AS days_in_arrears,
       is_open AND ({_AS_OF} - net) > 90 AS doubtful
FROM ({_RECEIVABLES_SQL}) r
"""

PAYMENTS_AGING_DAILY_SQL = f"""
SELECT bukrs, kunnr, budat, count(*) AS n_items,
       CAST(sum(CASE WHEN is_open THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS open_amount,
       CAST(sum(CASE WHEN is_open AND net < {_AS_OF} THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS overdue_amount,
       CAST(sum(CASE WHEN is_open AND {_AS_OF} - net > 90 THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS doubtful_amount,
       count(*) FILTER (WHERE NOT is_open AND augdt > net) AS n_closed_late,
       avg(CASE WHEN NOT is_open THEN augdt - budat END) AS avg_days_to_payment
FROM ({_RECEIVABLES_SQL}) r WHERE shkzg = 'S'
GROUP BY bukrs, kunnr, budat
"""

APPLIED_RECEIVABLES_SQL = f"""
WITH l AS (SELECT *, {_signed_sql(_shift_sql('dmbtr', 'hwaer'))} AS amount
           FROM (SELECT DISTINCT * FROM journal_lines) d WHERE koart = 'D'),
p AS (SELECT mandt, bukrs, belnr, hwaer, -sum(amount) AS received FROM l WHERE blart = 'DZ' GROUP BY ALL),
i AS (SELECT mandt, bukrs, augbl, hwaer, count(DISTINCT (gjahr, belnr)) AS n, sum(amount) AS applied, min(budat) AS first
      FROM l WHERE blart = 'RV' GROUP BY ALL)
SELECT p.*, coalesce(n, 0) AS n_invoices, coalesce(applied, 0) AS applied, received - coalesce(applied, 0) AS unapplied,
       first AS first_invoice_date
FROM p LEFT JOIN i ON i.mandt = p.mandt AND i.bukrs = p.bukrs AND i.augbl = p.belnr AND i.hwaer = p.hwaer
"""

PAYABLES_TURNOVER_SQL = """
WITH inv AS (SELECT DISTINCT * FROM journal_lines WHERE koart = 'K' AND blart = 'KR' AND shkzg = 'H'),
comp AS (SELECT DISTINCT bukrs, hwaer FROM journal_lines),
m AS (SELECT CAST(generate_series AS DATE) AS month_start
      FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)),
g AS (SELECT comp.*, m.month_start, last_day(m.month_start) AS me FROM comp, m),
c AS (
  SELECT g.bukrs, g.hwaer, g.month_start,
         coalesce(sum(CASE WHEN date_trunc('month', inv.budat) = g.month_start THEN inv.dmbtr END), 0) AS purchases,
         coalesce(sum(CASE WHEN inv.budat <= g.me AND (inv.augdt IS NULL OR inv.augdt > g.me)
                           THEN inv.dmbtr END), 0) AS closing_open
  FROM g LEFT JOIN inv ON inv.bukrs = g.bukrs AND inv.hwaer = g.hwaer
  GROUP BY g.bukrs, g.hwaer, g.month_start),
o AS (SELECT *, coalesce(lag(closing_open) OVER (PARTITION BY bukrs, hwaer ORDER BY month_start), 0) AS opening_open
      FROM c)
SELECT bukrs, hwaer, month_start, CAST(purchases AS DECIMAL(38,2)) AS purchases,
       CAST(opening_open AS DECIMAL(38,2)) AS opening_open, CAST(closing_open AS DECIMAL(38,2)) AS closing_open,
       CASE WHEN (opening_open + closing_open) <> 0
            THEN CAST(purchases AS DOUBLE) / (CAST(opening_open + closing_open AS DOUBLE) / 2) END AS turnover
FROM o
"""

CASH_DISCOUNT_UTILIZATION_SQL = f"""
WITH x AS (
  SELECT *, CASE WHEN d2 <> 0 OR d3 <> 0 THEN CAST(base + d1 AS DATE) ELSE net END AS disc1
  FROM ({_TERMS_SQL}) t
  WHERE koart = 'K' AND shkzg = 'H' AND augdt IS NOT NULL AND zbd1p > 0)
SELECT bukrs, lifnr, hwaer, count(*) AS n_invoices, count(*) FILTER (WHERE augdt < disc1) AS n_eligible,
       CAST(coalesce(sum(CASE WHEN augdt < disc1 THEN dmbtr * zbd1p * 0.01 END), 0) AS DECIMAL(38,5))
         AS discount_available,
       CAST(count(*) FILTER (WHERE augdt < disc1) AS DOUBLE) / count(*) AS utilization
FROM x GROUP BY bukrs, lifnr, hwaer
"""

PERIOD_LEDGER_SQL = f"""
SELECT bukrs, rldnr, kostl, hkont, prctr, hwaer,
       CAST(year(budat) AS INTEGER) AS fiscal_year, CAST(month(budat) AS INTEGER) AS fiscal_period,
       CAST(sum({_signed_sql('dmbtr')}) AS DECIMAL(38,2)) AS amount, count(*) AS n_lines
FROM journal_lines WHERE NOT coalesce(xtruerev, false)
GROUP BY bukrs, rldnr, kostl, hkont, prctr, hwaer, year(budat), month(budat)
"""

_GROUP = "bukrs, rldnr, kostl, hkont, prctr, hwaer"
_NULL_SAFE = " AND ".join(f"p.{c} IS NOT DISTINCT FROM g.{c}" for c in _GROUP.split(", "))

DENSIFY_LEDGER_SQL = f"""
WITH p AS (SELECT *, fiscal_year * 12 + fiscal_period - 1 AS m FROM ({PERIOD_LEDGER_SQL}) pl
           WHERE fiscal_year * 12 + fiscal_period - 1 BETWEEN 2023 * 12 AND 2024 * 12 + 11),
combos AS (SELECT {_GROUP}, min(m) AS m0 FROM p GROUP BY {_GROUP}),
g AS (SELECT c.*, s.generate_series AS m FROM combos c, generate_series(c.m0, 2024 * 12 + 11) s),
filled AS (SELECT g.*, coalesce(p.amount, 0) AS amount FROM g LEFT JOIN p ON {_NULL_SAFE} AND p.m = g.m),
run AS (SELECT *, sum(amount) OVER (PARTITION BY {_GROUP} ORDER BY m ROWS UNBOUNDED PRECEDING) AS cum FROM filled),
active AS (SELECT DISTINCT bukrs, m FROM p WHERE amount <> 0)
SELECT {_GROUP}, CAST(m // 12 AS INTEGER) AS fiscal_year, CAST(m % 12 + 1 AS INTEGER) AS fiscal_period,
       CAST(amount AS DECIMAL(38,2)) AS amount, CAST(cum AS DECIMAL(38,2)) AS cumulative_amount
FROM run WHERE EXISTS (SELECT 1 FROM active a WHERE a.bukrs = run.bukrs AND a.m = run.m)
"""

PROFIT_SUMMARY_SQL = f"""
WITH a AS (
  SELECT bukrs, hwaer, fiscal_year, fiscal_period,
         -coalesce(sum(amount) FILTER (WHERE starts_with(hkont, '00040')), 0) AS revenue,
         coalesce(sum(amount) FILTER (WHERE starts_with(hkont, '00050')), 0) AS cogs,
         coalesce(sum(amount) FILTER (WHERE starts_with(hkont, '00060')), 0) AS expenses,
         -coalesce(sum(amount) FILTER (WHERE starts_with(hkont, '00070')), 0) AS other_income
  FROM ({PERIOD_LEDGER_SQL}) pl WHERE rldnr = '0L'
  GROUP BY bukrs, hwaer, fiscal_year, fiscal_period
  HAVING count(*) FILTER (WHERE starts_with(hkont, '00040')) > 0)
SELECT bukrs, hwaer, fiscal_year, fiscal_period, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(cogs AS DECIMAL(38,2)) AS cogs, CAST(expenses AS DECIMAL(38,2)) AS expenses,
       CAST(other_income AS DECIMAL(38,2)) AS other_income,
       CAST(revenue - cogs AS DECIMAL(38,2)) AS gross_profit,
       CAST(revenue - cogs - expenses + other_income AS DECIMAL(38,2)) AS net_profit
FROM a
"""


def _convert_sql() -> str:
    from strata.plans.refdata import DAILY_FX_RATES_SQL
    return f"""
WITH d AS ({DAILY_FX_RATES_SQL}),
l AS (SELECT {_KEY}, budat, hwaer, {_signed_sql(_shift_sql('dmbtr', 'hwaer'))} AS amount_local FROM journal_lines),
t AS (SELECT unnest(['EUR', 'USD']) AS target_currency),
j AS (
  SELECT l.*, t.target_currency, CASE WHEN l.hwaer = t.target_currency THEN 1.0 ELSE d.rate END AS r
  FROM l CROSS JOIN t
  LEFT JOIN d ON d.kurst = 'M' AND d.mandt = l.mandt AND d.fcurr = l.hwaer AND d.tcurr = t.target_currency
             AND d.date = l.budat AND d.fcurr <> d.tcurr)
SELECT {_KEY}, budat, hwaer, target_currency, amount_local, CAST(amount_local AS DOUBLE) * r AS converted,
       r IS NULL AS conversion_missing
FROM j
"""


CONVERT_JOURNAL_AMOUNTS_SQL = _convert_sql()


# ---------------------------------------------------------------- payables measures

UPCOMING_DAYS = 14
PAYMENT_BLOCKS = ("A", "B")


def payable_lines(lines: DataFrame, as_of) -> DataFrame:
    """Vendor lines with due dates and payables measures at ``as_of``.

    ``payable`` is the amount owed (a vendor credit ``H`` is positive).
    Overdue ignores clearing while overdue-on-past-date requires the item to
    be uncleared; both are kept.  Partial payments are vendor payments that
    reference an invoice.
    """
    asof = F.lit(as_of).cast("date")
    k = lines.where(F.col("koart") == "K")
    due = net_due_date()
    payable = F.when(F.col("shkzg") == "H", F.col("dmbtr")).otherwise(-F.col("dmbtr")).cast("decimal(16,2)")
    zero = F.lit(0).cast("decimal(16,2)")
    uncleared = F.col("augdt").isNull()
    partial = (F.col("blart") == "KZ") & F.col("rebzg").isNotNull()
    return (k.withColumn("net_due_date", due).withColumn("discount1_date", discount1_date())
            .withColumn("payable", payable)
            .withColumn("overdue", F.when(asof > F.col("net_due_date"), payable).otherwise(zero))
            .withColumn("outstanding_not_overdue", F.when(asof <= F.col("net_due_date"), payable).otherwise(zero))
            .withColumn("partial_payment", F.when(partial, payable).otherwise(zero))
            .withColumn("overdue_on_past_date",
                        F.when((F.col("budat") < asof) & (F.col("net_due_date") < asof) & uncleared, payable)
                        .otherwise(zero) + F.col("partial_payment"))
            .withColumn("late_payment", F.when(F.col("augdt") > F.col("net_due_date"), payable).otherwise(zero))
            .withColumn("due_soon", F.when(F.col("net_due_date").between(asof, F.date_add(asof, UPCOMING_DAYS))
                                           & uncleared, payable).otherwise(zero))
            .withColumn("is_blocked", F.coalesce(F.col("zlspr").isin(*PAYMENT_BLOCKS), F.lit(False)))
            .withColumn("target_discount", F.when(F.col("blart") == "KR", F.col("dmbtr") * F.coalesce(
                F.col("zbd1p"), F.lit(0)) * F.lit(Decimal("0.01"))).otherwise(F.lit(0)).cast("decimal(20,5)"))
            .withColumn("discount_received", F.when((F.col("blart") == "KR") & F.col("augdt").isNotNull()
                                                    & (F.col("augdt") < F.col("discount1_date")),
                                                    F.col("target_discount")).otherwise(F.lit(0))
                        .cast("decimal(20,5)"))
            .withColumn("purchase", F.when((F.col("blart") == "KR") & (F.col("shkzg") == "H"), F.col("dmbtr"))
                        .otherwise(zero).cast("decimal(16,2)"))
            .withColumn("vendor_return", F.when(F.col("blart") == "KG", F.col("dmbtr")).otherwise(zero)
                        .cast("decimal(16,2)")))


def payables(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Vendor line items with overdue, outstanding, partial, late, due-soon, blocked,
    discount and return measures."""
    lines = payable_lines(_distinct_lines(spark, data_dir), as_of)
    return lines.select(*LINE_KEY, "lifnr", "blart", "budat", "net_due_date", "augdt", "hwaer", "payable",
                        "overdue", "outstanding_not_overdue", "overdue_on_past_date", "partial_payment",
                        "late_payment", "due_soon", "is_blocked", "target_discount", "discount_received",
                        "purchase", "vendor_return")


def payables_in_currencies(spark: SparkSession, data_dir: str, as_of=AS_OF, targets=tuple(TARGET_CURRENCIES)) -> DataFrame:
    """Open, overdue, blocked and late payables per company, vendor and target currency.

    Lines are summed per posting day and currency first and converted at that
    day's rate, corrected for the currency's decimals.  Amounts without a rate are
    left out and set ``incomplete_conversion``.
    """
    measures = ("payable", "overdue", "outstanding_not_overdue", "late_payment", "due_soon", "blocked")
    lines = payables(spark, data_dir, as_of).withColumn("blocked", F.when(F.col("is_blocked"), F.col("payable")).otherwise(F.lit(0)))
    daily = lines.groupBy("mandt", "bukrs", "lifnr", "hwaer", "budat").agg(*[F.sum(m).alias(m) for m in measures])
    priced = currency.convert(daily.withColumn("one", F.lit(1)), daily_fx_rates(spark, data_dir), "one", "hwaer", "budat", list(targets), out="rate")
    return priced.groupBy("bukrs", "lifnr", "target_currency").agg(
        *[F.sum(shift_decimals(m, "hwaer", precision=38).cast("double") * F.col("rate")).alias(m) for m in measures],
        F.bool_or("conversion_missing").alias("incomplete_conversion"))


def payables_overview(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per company, currency and posting period: payables totals shown as negative
    liabilities, blocked item counts and discount received against the target."""
    p = payables(spark, data_dir, as_of)
    d = "decimal(38,2)"

    def flipped(c):
        return (-F.sum(c)).cast(d).alias(c)

    return (p.groupBy("bukrs", "hwaer", F.year("budat").alias("fiscal_year"),
                      F.month("budat").alias("fiscal_period"))
            .agg(flipped("payable"), flipped("overdue"), flipped("outstanding_not_overdue"),
                 flipped("overdue_on_past_date"), flipped("late_payment"), flipped("due_soon"),
                 F.count(F.lit(1)).alias("n_items"), F.count_if("is_blocked").alias("n_blocked"),
                 F.sum("discount_received").cast("decimal(38,5)").alias("discount_received"),
                 F.sum("target_discount").cast("decimal(38,5)").alias("target_discount"))
            .withColumn("discount_ratio", safe_div(F.col("discount_received").cast("double"),
                                                   F.col("target_discount").cast("double"))))


def days_payable_outstanding(spark: SparkSession, data_dir: str, as_of=AS_OF, start=SPAN_START,
                             end=SPAN_END, ledger_id: str = "0L") -> DataFrame:
    """Cumulative overdue and partially paid payables x days in the month over cost of goods sold.

    Both sides are monthly aggregates per company; the running sum runs over
    a dense month grid so idle months carry the balance.  Goods sold are
    taken from one ledger, since parallel ledgers repeat the same postings.
    """
    p = payables(spark, data_dir, as_of)
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    lo, hi = start_d.year * 12 + start_d.month - 1, end_d.year * 12 + end_d.month - 1
    idx = F.year("budat") * 12 + F.month("budat") - 1
    monthly = (p.groupBy("bukrs", "hwaer", idx.alias("__m"))
               .agg(F.sum("overdue_on_past_date").cast("decimal(38,2)").alias("overdue_and_partial"))
               .where(F.col("__m") <= hi))
    # Earlier postings count in the running sum, as an opening balance.
    dense = densify_running(monthly, ["bukrs", "hwaer"], "__m", hi,
                            {"overdue_and_partial": "cumulative_payables"}).where(F.col("__m") >= lo)
    cogs = (period_ledger(spark, data_dir).where((F.col("rldnr") == ledger_id) & F.col("hkont").startswith(PROFIT_CLASSES["cogs"]))
            .groupBy("bukrs", "hwaer", (F.col("fiscal_year") * 12 + F.col("fiscal_period") - 1).alias("__m"))
            .agg(F.sum("amount").cast("decimal(38,2)").alias("cogs")))
    month = F.make_date((F.col("__m") / 12).cast("int"), (F.col("__m") % 12 + 1).cast("int"), F.lit(1))
    out = dense.join(cogs, ["bukrs", "hwaer", "__m"], "left").withColumn("month_start", month)
    days = F.dayofmonth(F.last_day("month_start"))
    return out.select("bukrs", "hwaer", "month_start", "overdue_and_partial",
                      F.col("cumulative_payables").cast("decimal(38,2)").alias("cumulative_payables"),
                      F.coalesce("cogs", F.lit(0).cast("decimal(38,2)")).alias("cogs"),
                      safe_div(F.col("cumulative_payables").cast("double") * days,
                               F.col("cogs").cast("double")).alias("days_payable_outstanding"))


def check_journal_keys(spark: SparkSession, data_dir: str, report_root: str) -> None:
    """Write the duplicate-key report as a new version; fail when it has any row."""
    report = journal_key_check(spark, data_dir)
    VersionedTable(spark, report_root).write(report)
    require_empty(report, "journal lines: line keys repeat")


PAYABLES_SQL = f"""
WITH k AS (
  SELECT *, CASE WHEN d2 <> 0 OR d3 <> 0 THEN CAST(base + d1 AS DATE) ELSE net END AS disc1,
         CAST(CASE WHEN shkzg = 'H' THEN dmbtr ELSE -dmbtr END AS DECIMAL(16,2)) AS payable,
         CASE WHEN blart = 'KZ' AND rebzg IS NOT NULL THEN 1 ELSE 0 END AS is_partial
  FROM ({_TERMS_SQL}) t WHERE koart = 'K')
SELECT {_KEY}, lifnr, blart, budat, net AS net_due_date, augdt, hwaer, payable,
       CAST(CASE WHEN {_AS_OF} > net THEN payable ELSE 0 END AS DECIMAL(16,2)) AS overdue,
       CAST(CASE WHEN {_AS_OF} <= net THEN payable ELSE 0 END AS DECIMAL(16,2)) AS outstanding_not_overdue,
       CASE WHEN budat < {_AS_OF} AND net < {_AS_OF} AND augdt IS NULL THEN payable ELSE 0 END
         + CASE WHEN is_partial = 1 THEN payable ELSE 0 END AS overdue_on_past_date,
       CAST(CASE WHEN is_partial = 1 THEN payable ELSE 0 END AS DECIMAL(16,2)) AS partial_payment,
       CAST(CASE WHEN augdt > net THEN payable ELSE 0 END AS DECIMAL(16,2)) AS late_payment,
       CAST(CASE WHEN net BETWEEN {_AS_OF} AND {_AS_OF} + 14 AND augdt IS NULL THEN payable ELSE 0 END
            AS DECIMAL(16,2)) AS due_soon,
       coalesce(zlspr IN ('A', 'B'), false) AS is_blocked,
       CAST(CASE WHEN blart = 'KR' THEN dmbtr * coalesce(zbd1p, 0) * 0.01 ELSE 0 END AS DECIMAL(20,5)) AS target_discount,
       CAST(CASE WHEN blart = 'KR' AND augdt IS NOT NULL AND augdt < disc1 THEN dmbtr * coalesce(zbd1p, 0) * 0.01
                 ELSE 0 END AS DECIMAL(20,5)) AS discount_received,
       CAST(CASE WHEN blart = 'KR' AND shkzg = 'H' THEN dmbtr ELSE 0 END AS DECIMAL(16,2)) AS purchase,
       CAST(CASE WHEN blart = 'KG' THEN dmbtr ELSE 0 END AS DECIMAL(16,2)) AS vendor_return
FROM k
"""

PAYABLES_OVERVIEW_SQL = f"""
SELECT bukrs, hwaer, year(budat) AS fiscal_year, month(budat) AS fiscal_period,
       CAST(-sum(payable) AS DECIMAL(38,2)) AS payable, CAST(-sum(overdue) AS DECIMAL(38,2)) AS overdue,
       CAST(-sum(outstanding_not_overdue) AS DECIMAL(38,2)) AS outstanding_not_overdue,
       CAST(-sum(overdue_on_past_date) AS DECIMAL(38,2)) AS overdue_on_past_date,
       CAST(-sum(late_payment) AS DECIMAL(38,2)) AS late_payment, CAST(-sum(due_soon) AS DECIMAL(38,2)) AS due_soon,
       count(*) AS n_items, count(*) FILTER (WHERE is_blocked) AS n_blocked,
       CAST(sum(discount_received) AS DECIMAL(38,5)) AS discount_received,
       CAST(sum(target_discount) AS DECIMAL(38,5)) AS target_discount,
       CASE WHEN sum(target_discount) <> 0
            THEN CAST(sum(discount_received) AS DOUBLE) / CAST(sum(target_discount) AS DOUBLE) END AS discount_ratio
FROM ({PAYABLES_SQL}) p GROUP BY bukrs, hwaer, year(budat), month(budat)
"""


def _overdue_by_customer_sql() -> str:
    from strata.plans.refdata import DAILY_FX_RATES_SQL
    return f"""
WITH d AS ({DAILY_FX_RATES_SQL}),
r AS ({RECEIVABLES_AGING_SQL}),
a AS (SELECT mandt, bukrs, kunnr, hwaer FROM (SELECT DISTINCT * FROM journal_lines) j),
c AS (
  SELECT r.mandt, r.bukrs, r.kunnr, x.hwaer,
         CAST(sum(open_overdue) AS DECIMAL(38,2)) AS overdue_local,
         CAST(sum(CASE WHEN doubtful THEN amount END) AS DECIMAL(38,2)) AS doubtful_local,
         count(*) FILTER (WHERE open_overdue <> 0) AS n_overdue_items
  FROM r JOIN (SELECT DISTINCT mandt, bukrs, gjahr, belnr, buzei, hwaer FROM journal_lines) x
    USING (mandt, bukrs, gjahr, belnr, buzei)
  GROUP BY r.mandt, r.bukrs, r.kunnr, x.hwaer),
t AS (SELECT unnest(['EUR', 'USD']) AS target_currency),
j AS (SELECT c.*, t.target_currency, CASE WHEN c.hwaer = t.target_currency THEN 1.0 ELSE d.rate END AS rate
      FROM c CROSS JOIN t LEFT JOIN d ON d.kurst = 'M' AND d.mandt = c.mandt AND d.fcurr = c.hwaer
        AND d.tcurr = t.target_currency AND d.date = {_AS_OF} AND d.fcurr <> d.tcurr)
SELECT bukrs, kunnr, hwaer, target_currency, n_overdue_items, overdue_local, doubtful_local,
       CAST({_shift_sql("overdue_local", "hwaer")} AS DOUBLE) * rate AS overdue,
       CAST(coalesce({_shift_sql("doubtful_local", "hwaer")}, 0) AS DOUBLE) * rate AS doubtful,
       rate IS NULL AS conversion_missing
FROM j
"""


OVERDUE_RECEIVABLES_BY_CUSTOMER_SQL = _overdue_by_customer_sql()


DAYS_PAYABLE_OUTSTANDING_SQL = f"""
WITH p AS (SELECT bukrs, hwaer, year(budat) * 12 + month(budat) - 1 AS m,
                  CAST(sum(overdue_on_past_date) AS DECIMAL(38,2)) AS v
           FROM ({PAYABLES_SQL}) x GROUP BY bukrs, hwaer, year(budat) * 12 + month(budat) - 1),
q AS (SELECT * FROM p WHERE m BETWEEN 2023 * 12 AND 2024 * 12 + 11),
k AS (SELECT bukrs, hwaer, min(m) AS m0 FROM q GROUP BY bukrs, hwaer),
g AS (SELECT k.bukrs, k.hwaer, s.generate_series AS m FROM k, generate_series(k.m0, 2024 * 12 + 11) s),
f AS (SELECT g.*, coalesce(q.v, 0) AS v FROM g LEFT JOIN q ON q.bukrs = g.bukrs AND q.hwaer = g.hwaer AND q.m = g.m),
r AS (SELECT *, sum(v) OVER (PARTITION BY bukrs, hwaer ORDER BY m ROWS UNBOUNDED PRECEDING) AS cum FROM f),
c AS (SELECT bukrs, hwaer, fiscal_year * 12 + fiscal_period - 1 AS m, CAST(sum(amount) AS DECIMAL(38,2)) AS cogs
      FROM ({PERIOD_LEDGER_SQL}) l WHERE rldnr = '0L' AND starts_with(hkont, '00050') GROUP BY ALL),
o AS (SELECT r.*, c.cogs, make_date(CAST(r.m // 12 AS INTEGER), CAST(r.m % 12 + 1 AS INTEGER), 1) AS month_start
      FROM r LEFT JOIN c ON c.bukrs = r.bukrs AND c.hwaer = r.hwaer AND c.m = r.m)
SELECT bukrs, hwaer, month_start, CAST(v AS DECIMAL(38,2)) AS overdue_and_partial,
       CAST(cum AS DECIMAL(38,2)) AS cumulative_payables, CAST(coalesce(cogs, 0) AS DECIMAL(38,2)) AS cogs,
       CASE WHEN cogs <> 0 THEN CAST(cum AS DOUBLE) * day(last_day(month_start)) / CAST(cogs AS DOUBLE) END
         AS days_payable_outstanding
FROM o
"""
