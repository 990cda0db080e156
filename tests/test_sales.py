import pytest

from strata.plans import sales
from tests.conftest import assert_same, duck

CASES = [
    (sales.order_items_current_state, sales.ORDER_ITEMS_CURRENT_STATE_SQL),
    (sales.order_items_merge_increment, sales.ORDER_ITEMS_CURRENT_STATE_SQL),
    (sales.sales_order_lines, sales.SALES_ORDER_LINES_SQL),
    (sales.nested_sales_orders, sales.NESTED_SALES_ORDERS_SQL),
    (sales.orders_daily, sales.ORDERS_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_current_state_columns(spark, small_dir):
    df = sales.order_items_current_state(spark, small_dir)
    assert df.columns == ["mandt", "vbeln", "posnr", "matnr", "werks", "kwmeng", "netwr",
                          "waerk", "erdat", "abgru", "arktx", "recordstamp"]
    assert df.count() == df.select(*sales.ITEM_KEY).distinct().count()


def test_current_state_rules(spark):
    # Hand-built change log: ties on stamp, a NULL flag, delete then re-insert.
    rows = [
        ("100", "1", "10", "M1", "P1", 1, 10, "EUR", "2024-01-01", None, "a", "2024-01-01 00:00:00", "I", False),
        ("100", "1", "10", "M1", "P1", 2, 20, "EUR", "2024-01-01", None, "b", "2024-01-02 00:00:00", "U", False),
        ("100", "1", "10", "M1", "P1", 2, 20, "EUR", "2024-01-01", None, "b", "2024-01-02 00:00:00", "D", False),
        ("100", "1", "20", "M1", "P1", 1, 10, "EUR", "2024-01-01", None, "c", "2024-01-01 00:00:00", "D", False),
        ("100", "1", "20", "M1", "P1", 3, 30, "EUR", "2024-01-01", None, "d", "2024-01-03 00:00:00", "I", False),
        ("100", "1", "30", "M1", "P1", 1, 10, "EUR", "2024-01-01", None, "e", "2024-01-01 00:00:00", None, None),
        ("100", None, "40", "M1", "P1", 1, 10, "EUR", "2024-01-01", None, "f", "2024-01-01 00:00:00", "I", False),
        ("100", "1", "50", "M1", "P1", 1, 10, "EUR", "2024-01-01", None, "g", "2024-01-01 00:00:00", "U", True),
    ]
    from strata.operators import cdc
    from strata.sources.schemas import DDL
    sel = ("mandt, vbeln, posnr, matnr, werks, CAST(q AS DECIMAL(15,3)) kwmeng, CAST(v AS DECIMAL(15,2)) netwr, "
           "waerk, CAST(d AS DATE) erdat, abgru, arktx, CAST(ts AS TIMESTAMP) recordstamp, operation_flag, is_deleted")
    raw = spark.createDataFrame(rows, "mandt string, vbeln string, posnr string, matnr string, werks string, q int, "
                                "v int, waerk string, d string, abgru string, arktx string, ts string, "
                                "operation_flag string, is_deleted boolean").selectExpr(*sel.split(", "))
    assert set(raw.columns) == {f.split()[0] for f in DDL["order_item_log"].split(", ")}
    out = {r.posnr: r.arktx for r in cdc.current_state(raw, sales.ITEM_KEY).collect()}
    assert out == {"20": "d", "30": "e"}
    tomb = {r.posnr: r.deleted for r in cdc.current_state(raw, sales.ITEM_KEY, keep_tombstones=True).collect()}
    assert tomb == {"10": True, "20": False, "30": False, "50": True}


def test_quantiles_within_rank_error(spark, mid_dir):
    from pyspark.sql import functions as F
    q = {(r.werks, r.month_start): r for r in sales.order_value_quantiles(spark, mid_dir).collect()}
    items = sales.order_items_current_state(spark, mid_dir).select(
        "werks", F.trunc("erdat", "month").alias("m"), F.col("netwr").cast("double").alias("v")).collect()
    groups = {}
    for r in items:
        groups.setdefault((r.werks, r.m), []).append(r.v)
    assert set(groups) == set(q)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert q[key].n_lines == n
        for p, got in ((0.5, q[key].p50), (0.95, q[key].p95)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
