from pyspark.sql import functions as F

from strata.plans import finance, refdata, statements
from tests.conftest import rows_of


def test_every_account_reaches_one_statement_branch(spark, small_dir):
    acc = statements.statement_hierarchy(spark, small_dir)
    level1 = acc.where(F.col("level") == 1).groupBy("hkont").count()
    assert level1.where("count != 1").count() == 0
    posted = spark.read.parquet(f"{small_dir}/journal_lines.parquet").select("hkont").distinct().count()
    assert acc.select("hkont").distinct().count() == posted


def test_statement_children_sum_to_parents(spark, small_dir):
    fs = statements.financial_statement(spark, small_dir).where("statement IS NOT NULL")
    keys = ["statement", "rldnr", "bukrs", "hwaer", "fiscal_year", "fiscal_period"]
    total = lambda level: fs.where(F.col("level") == level).groupBy(*keys).agg(F.sum("amount").alias("a"))
    assert rows_of(total(2)) == rows_of(total(1))


def test_ledgers_stay_apart_and_free_accounts_are_reported(spark):
    nodes = spark.createDataFrame([("TOP", None, None, None), ("RESULT", "TOP", None, None), ("SALES", "RESULT", "0004000000", "0004999999")],
                                  "node string, parent string, valfrom string, valto string")
    ledger = spark.createDataFrame([("0L", "1000", "EUR", "0004000001", 2024, 12, 5), ("2L", "1000", "EUR", "0004000001", 2024, 12, 5),
                                    ("0L", "1000", "EUR", "0009000000", 2024, 12, 7)],
                                   "rldnr string, bukrs string, hwaer string, hkont string, fiscal_year int, fiscal_period int, amount int")
    accounts = statements.account_nodes(nodes, ledger.select("hkont").distinct())
    got = {(r.node, r.rldnr): int(r.cumulative_amount) for r in statements.node_amounts(ledger, accounts).collect()}
    assert got == {("RESULT", "0L"): 5, ("RESULT", "2L"): 5, ("SALES", "0L"): 5, ("SALES", "2L"): 5, ("NOT_ASSIGNED", "0L"): 7}


def test_cumulative_is_running_sum(spark, small_dir):
    fs = statements.financial_statement(spark, small_dir).toPandas()
    for _, g in fs.groupby(["node", "rldnr", "bukrs", "hwaer"]):
        g = g.sort_values(["fiscal_year", "fiscal_period"])
        assert (g.amount.astype(float).cumsum() - g.cumulative_amount.astype(float)).abs().max() < 1e-6


def test_balance_sheet_has_languages_and_converts(spark, small_dir):
    bs = statements.balance_sheet_and_pnl(spark, small_dir)
    assert {r.language for r in bs.select("language").distinct().collect()} == {"E", "D"}
    same = bs.where(F.col("hwaer") == F.col("target_currency"))
    assert same.where(F.abs(F.col("converted") - F.col("amount").cast("double")) > 1e-6).count() == 0


def test_label_hierarchy_falls_back_to_names(spark, small_dir):
    lab = statements.label_hierarchy(spark, small_dir).collect()
    assert all(r.node_text for r in lab)
    assert any(r.node_text == r.node for r in lab)


def test_payables_measures(spark, small_dir):
    p = finance.payables(spark, small_dir).toPandas()
    assert (p.koart if "koart" in p else None) is None
    assert ((p.overdue.astype(float) == 0) | (p.outstanding_not_overdue.astype(float) == 0)).all()
    ov = finance.payables_overview(spark, small_dir).agg(F.sum("payable")).first()[0]
    assert float(ov) == -float(p.payable.astype(float).sum())
    dpo = finance.days_payable_outstanding(spark, small_dir)
    assert dpo.count() == dpo.select("bukrs", "hwaer", "month_start").distinct().count()


def test_balance_sheet_corrects_decimals_before_converting(spark, small_dir):
    yen = statements.balance_sheet_and_pnl(spark, small_dir).where("hwaer = 'JPY' and target_currency = 'EUR' and amount <> 0")
    rates = refdata.period_fx_rates(spark, small_dir).where("mandt = '100' and fcurr = 'JPY' and tcurr = 'EUR'")
    both = yen.join(rates, (yen.fiscal_year == rates.year) & (yen.fiscal_period == rates.month))
    rows = both.select("amount", "closing_rate", "converted").where("closing_rate is not null").collect()
    assert all(abs(r.converted - float(r.amount) * 100 * r.closing_rate) <= 1e-6 * abs(r.converted) for r in rows)
