import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import finance
from tests.conftest import assert_same, duck

CASES = [
    (finance.journal_key_check, finance.JOURNAL_KEY_CHECK_SQL),
    (finance.journal_lines_load, finance.JOURNAL_LINES_LOAD_SQL),
    (finance.ledger_row_policy_extract, finance.LEDGER_ROW_POLICY_EXTRACT_SQL),
    (finance.journal_decimal_fix, finance.JOURNAL_DECIMAL_FIX_SQL),
    (finance.convert_journal_amounts, finance.CONVERT_JOURNAL_AMOUNTS_SQL),
    (finance.accounting_documents, finance.ACCOUNTING_DOCUMENTS_SQL),
    (finance.due_dates, finance.DUE_DATES_SQL),
    (finance.open_and_cleared_items, finance.OPEN_AND_CLEARED_ITEMS_SQL),
    (finance.receivables_aging, finance.RECEIVABLES_AGING_SQL),
    (finance.applied_receivables, finance.APPLIED_RECEIVABLES_SQL),
    (finance.payments_aging_daily, finance.PAYMENTS_AGING_DAILY_SQL),
    (finance.payables_turnover, finance.PAYABLES_TURNOVER_SQL),
    (finance.cash_discount_utilization, finance.CASH_DISCOUNT_UTILIZATION_SQL),
    (finance.period_ledger, finance.PERIOD_LEDGER_SQL),
    (finance.densify_ledger, finance.DENSIFY_LEDGER_SQL),
    (finance.profit_summary, finance.PROFIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_payments_and_the_invoices_they_clear(spark):
    """One payment clears two invoices, one nothing; an invoice cleared by a credit memo is in neither."""
    day = dt.date(2024, 1, 1)
    rows = [("P1", "DZ", -90, None), ("P1", "DZ", -30, None), ("I1", "RV", 50, "P1"), ("I1", "RV", 20, "P1"), ("I2", "RV", 30, "P1"),
            ("P2", "DZ", -5, "P2"), ("I3", "RV", 7, "C1"), ("I4", "RV", 9, None)]
    lines = spark.createDataFrame(
        [("100", "1000", "2024", b, t, "EUR", day + dt.timedelta(i), c, Decimal(a)) for i, (b, t, a, c) in enumerate(rows)],
        "mandt string, bukrs string, gjahr string, belnr string, blart string, hwaer string, budat date, augbl string, amount decimal(20,3)")
    got = {r.belnr: (r.received, r.n_invoices, r.applied, r.unapplied, r.first_invoice_date) for r in finance.applied_payments(lines).collect()}
    assert got == {"P1": (120, 2, 100, 20, dt.date(2024, 1, 3)), "P2": (5, 0, 0, 5, None)}


def test_days_payable_take_goods_sold_from_one_ledger(spark, small_dir):
    leading = finance.days_payable_outstanding(spark, small_dir)
    other = finance.days_payable_outstanding(spark, small_dir, ledger_id="2L")
    cost = lambda df: {(r.bukrs, r.hwaer, r.month_start): r.cogs for r in df.collect()}
    assert any(cost(leading).values()) and cost(leading) != cost(other)


def test_payables_convert_to_each_currency(spark, small_dir):
    """Where a company's currency is the target, sums equal those of the lines."""
    report = finance.payables_in_currencies(spark, small_dir)
    assert report.count() == report.select("bukrs", "lifnr", "target_currency").distinct().count()
    euros = finance.payables(spark, small_dir).groupBy("bukrs", "lifnr").agg(
        F.sum("payable").cast("double").alias("want"), F.bool_and(F.col("hwaer") == "EUR").alias("only_euros")).where("only_euros")
    both = report.where("target_currency = 'EUR'").join(euros, ["bukrs", "lifnr"])
    assert both.count() > 0 == both.where("abs(payable - want) > 0.001 OR incomplete_conversion").count()


def test_ledger_by_account_keeps_every_line(spark, small_dir):
    lines = finance.ledger_by_account(spark, small_dir)
    assert lines.count() == finance.journal_lines_load(spark, small_dir).count()
    assert lines.where("budat_month <> trunc(budat, 'month')").count() == 0
