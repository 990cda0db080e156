"""Order to cash on hand-computed documents, and daily invoices against SQL."""

import datetime as dt
from decimal import Decimal

from strata.plans import fulfillment as ff
from strata.sources.schemas import schema
from tests.conftest import assert_same, duck

D = dt.date


def _lines(spark, *rows):
    """Document lines from (number, type, preceding number, fields); every line number is 10."""
    names = schema("sales_documents").names
    out = []
    for vbeln, vbtyp, vgbel, fields in rows:
        row = {"mandt": "100", "vbeln": vbeln, "posnr": "10", "vbtyp": vbtyp, "vgbel": vgbel, "vgpos": "10"} | fields
        for c in ("lfimg", "fkimg", "netwr"):
            row[c] = None if row.get(c) is None else Decimal(row[c])
        out.append(tuple(row.get(c) for c in names))
    return spark.createDataFrame(out, schema("sales_documents"))


def _sent(quantity, planned, proof):
    return {"lfimg": quantity, "lfdat": planned, "wadat_ist": proof, "podat": proof}


def _bill(order, quantity, day, **more):
    return {"aubel": order, "aupos": "10", "fkimg": quantity, "netwr": quantity * 10, "waerk": "EUR", "fkdat": day} | more


def _orders(spark, *orders):
    rows = [("100", o, "10", Decimal(q), Decimal(q * 10), "EUR", D(2024, 1, 1), abgru) for o, q, abgru in orders]
    return spark.createDataFrame(rows, "mandt string, vbeln string, posnr string, kwmeng decimal(15,3), netwr decimal(15,2), "
                                       "waerk string, erdat date, abgru string")


def _report(spark, orders, *lines):
    flow = ff.document_flow(_lines(spark, *lines))
    items = ff.item_fulfillment(_orders(spark, *orders), flow, "2024-06-30")
    return {r.vbeln: r for r in ff.order_fulfillment(items).collect()}


def test_split_unbilled_returned_and_cancelled_documents(spark):
    early, late = D(2024, 2, 1), D(2024, 3, 1)
    got = _report(
        spark, [("split", 10, None), ("unbilled", 5, None), ("back", 4, None), ("cancelled", 3, None), ("rejected", 2, "A1"), ("new", 1, None)],
        ("d1", "J", "split", _sent(6, early, early)), ("d2", "J", "split", _sent(4, early, late)),
        ("i1", "M", "d1", _bill("split", 6, early)), ("i2", "M", "d2", _bill("split", 4, late)),
        ("d3", "J", "unbilled", _sent(5, late, early)),
        ("d4", "J", "back", _sent(4, late, early)), ("i4", "M", "d4", _bill("back", 4, early)),
        ("r4", "T", "back", _sent(1, None, late)), ("c4", "O", "r4", _bill("back", 1, late)),
        ("d5", "J", "cancelled", _sent(3, late, early)), ("i5", "M", "d5", _bill("cancelled", 3, early, fksto=True)),
        ("n5", "N", "d5", _bill("cancelled", 3, early)))
    fields = ("delivered", "returned", "billed", "credited", "pending_delivery", "pending_billing", "billed_value", "on_time_in_full",
              "n_one_touch_items", "delivery_days", "cycle_days")
    assert {o: tuple(r[f] for f in fields) for o, r in got.items()} == {
        "split": (10, 0, 10, 0, 0, 0, 100, False, 0, 60, 60),
        "unbilled": (5, 0, 0, 0, 0, 5, 0, True, 0, 31, None),
        "back": (4, 1, 4, 1, 0, 0, 30, True, 1, 31, 31),
        "cancelled": (3, 0, 0, 0, 0, 3, 0, True, 0, 31, None),
        "rejected": (0, 0, 0, 0, 0, 0, 0, None, 0, None, None),
        "new": (0, 0, 0, 0, 1, 0, 0, None, 0, None, None)}


def test_overdue_delivery_is_late_and_a_planned_one_is_open(spark):
    got = _report(spark, [("overdue", 2, None), ("planned", 2, None)],
                  ("d1", "J", "overdue", _sent(2, D(2024, 5, 1), None)), ("d2", "J", "planned", _sent(2, D(2024, 8, 1), None)))
    assert {o: (r.on_time_in_full, r.pending_delivery) for o, r in got.items()} == {"overdue": (False, 2), "planned": (None, 2)}


def test_cancelled_invoice_billed_again_counts_once(spark):
    day = D(2024, 2, 1)
    lines = [("d", "J", "o", _sent(3, day, day)), ("i1", "M", "d", _bill("o", 3, day)), ("n1", "N", "d", _bill("o", 3, day)),
             ("i2", "M", "d", _bill("o", 3, day))]
    assert [r.billed_quantity for r in ff.document_flow(_lines(spark, *lines)).collect()] == [3]


def test_delivery_performance_looks_at_each_delivery(spark, tmp_path):
    early, late = D(2024, 1, 4), D(2024, 1, 9)
    lines = _lines(spark, ("a", "J", "o", _sent(3, D(2024, 1, 5), early)), ("b", "J", "o", _sent(2, D(2024, 1, 5), late)),
                   ("c", "J", "o", _sent(2, D(2024, 12, 30), None)), ("d", "J", "o", _sent(2, D(2024, 1, 5), None)), ("i", "M", "a", _bill("o", 1, late)))
    lines.write.parquet(str(tmp_path / "sales_documents.parquet"))
    got = {r.delivery: (r.on_time, r.days_late, r.unbilled_quantity) for r in ff.delivery_performance(spark, str(tmp_path), "2024-06-30").collect()}
    assert got == {"a": (True, 0, 2), "b": (False, 4, 2), "c": (None, 0, 0), "d": (False, 177, 0)}


def test_every_order_is_reported_once(spark, small_dir):
    report = ff.order_to_cash(spark, small_dir)
    orders = ff.order_items_current_state(spark, small_dir).select("mandt", "vbeln").distinct()
    assert report.count() == orders.count() == report.join(orders, ["mandt", "vbeln"]).count()


def test_invoices_daily_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(ff.invoices_daily(spark, folder), duck(folder), ff.INVOICES_DAILY_SQL)
