import datetime as dt

from pyspark.sql import functions as F

from strata.operators.stock import remaining_layers
from strata.operators.units import convert_units
from strata.plans import inventory, procurement
from tests.conftest import rows_of


def test_unit_conversion_round_trip_and_errors(spark):
    df = spark.createDataFrame([(1.5, "KG", "LB"), (2.0, "L", "ML"), (3.0, "EA", "KG"), (25.0, "CEL", "K"),
                                (1.0, "XX", "KG")], "q double, f string, t string")
    out = {(r.f, r.t): (r.converted_quantity, r.conversion_status) for r in convert_units(df, "q", "f", "t").collect()}
    assert abs(out[("KG", "LB")][0] - 1.5 / 0.45359237) < 1e-9
    assert abs(out[("L", "ML")][0] - 2000.0) < 1e-9
    assert out[("EA", "KG")] == (None, "ERROR")
    assert abs(out[("CEL", "K")][0] - 298.15) < 1e-9
    assert out[("XX", "KG")] == (None, "ERROR")
    back = convert_units(convert_units(df.where("f = 'KG'"), "q", "f", "t").withColumnRenamed(
        "converted_quantity", "lb").drop("conversion_status"), "lb", "t", "f")
    assert abs(back.first().converted_quantity - 1.5) < 1e-9


def test_stock_units_cover_every_move(spark, small_dir):
    out = inventory.convert_stock_units(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/stock_moves.parquet").count()
    assert out.count() == n * len(inventory.REPORT_UNITS)
    assert out.where((F.col("conversion_status") == "OK") & F.col("converted_quantity").isNull()).count() == 0


def test_stock_by_type_has_no_nulls(spark, small_dir):
    out = inventory.stock_by_type(spark, small_dir)
    assert out.where(F.col("quantity").isNull()).count() == 0
    assert {r.stock_type for r in out.select("stock_type").distinct().collect()} <= \
        set(inventory.STOCK_TYPE_COLUMNS) | {"on_order"}


def test_inventory_value_is_keyed(spark, small_dir):
    out = inventory.inventory_value_and_turns(spark, small_dir)
    assert out.count() == out.select("matnr", "werks", "month_start").distinct().count()


def test_oldest_goods_leave_first_and_expire(spark):
    """100 come in January and 50 in March, 80 leave in March; a shelf life of 60 days ends for January's rest in March."""
    day = dt.date
    flow = spark.createDataFrame(
        [("M", "P", day(2024, 1, 10), 100, 100, 0), ("M", "P", day(2024, 3, 5), 50, 50, 0), ("M", "P", day(2024, 3, 20), 0, -80, 80)],
        "matnr string, werks string, date date, received int, change int, issued int")
    materials = spark.createDataFrame(
        [("M", "FERT", 60, [("P", day(2023, 12, 1), 20.0, 1.0, 10), ("P", day(2024, 3, 1), None, 1.0, 10), ("P", day(2024, 4, 1), 30.0, 1.0, 10)])],
        "matnr string, mtart string, mhdhb int, prices array<struct<werks: string, month_start: date, stprs: double, verpr: double, peinh: int>>")
    got = [(r.month_start.month, int(r.stock_quantity), r.unit_price, r.stock_value, int(r.obsolete_quantity), r.obsolete_value, r.issue_value,
            r.inventory_turns) for r in inventory.inventory_value(flow, materials, "2024-05-31").orderBy("month_start").collect()]
    assert got == [(1, 100, 2.0, 200.0, 0, 0.0, 0.0, None), (2, 100, 2.0, 200.0, 0, 0.0, 0.0, 0.0), (3, 70, 2.0, 140.0, 20, 40.0, 160.0, 0.8),
                   (4, 70, 3.0, 210.0, 20, 60.0, 0.0, 0.0), (5, 70, 3.0, 210.0, 70, 210.0, 0.0, 0.0)]


def test_layers_are_the_latest_receipts(spark):
    receipts = spark.createDataFrame([("a", 1, 5), ("a", 2, 4), ("a", 3, 2), ("b", 1, 3), ("c", 1, 3)], "k string, date int, received int")
    stock = spark.createDataFrame([("a", 5), ("b", 7), ("c", -1), ("d", 2)], "k string, on_hand int")
    got = {tuple(r) for r in remaining_layers(receipts, stock, ["k"]).collect()}
    assert got == {("a", 3, 2), ("a", 2, 3), ("b", 1, 3), ("b", None, 4), ("d", None, 2)}


def test_layers_and_monthly_value_agree(spark, small_dir):
    """Layers past the shelf life are what the last month reports as expired, and all layers make up the stock."""
    shelf = spark.read.parquet(f"{small_dir}/materials.parquet").select("matnr", "mhdhb")
    layers = inventory.stock_layers(spark, small_dir).join(shelf, "matnr").groupBy("matnr", "werks").agg(
        F.sum("quantity").alias("stock"), F.sum(F.when(F.col("age_days") > F.col("mhdhb"), F.col("quantity")).otherwise(0)).alias("expired"))
    value = inventory.inventory_value_and_turns(spark, small_dir).where("month_start = '2024-12-01' AND stock_quantity > 0")
    assert rows_of(layers) == rows_of(value.select("matnr", "werks", "stock_quantity", "obsolete_quantity"))


def test_allocation_sums_to_item_value(spark, small_dir):
    out = procurement.allocate_purchases_and_invoice_flow(spark, small_dir)
    per_item = out.where(F.col("item_value").isNotNull()).groupBy("ebeln", "ebelp").agg(
        F.sum("allocated_value").alias("a"), F.first("item_value").alias("v"))
    assert per_item.where(F.abs(F.col("a") - F.col("v").cast("double")) > 1e-6).count() == 0
