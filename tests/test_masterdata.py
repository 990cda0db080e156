"""Views with texts per language and prefix hierarchies."""

from pyspark.sql import functions as F

from strata.operators.hierarchy import interval_owner, nearest_prefixes
from strata.plans import masterdata as md
from tests.conftest import assert_same, duck


def test_material_master_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(md.material_master(spark, folder), duck(folder), md.MATERIAL_MASTER_SQL)


def test_cost_centers_have_a_row_per_language(spark, small_dir):
    rows = md.cost_center_master(spark, small_dir)
    posted = spark.read.parquet(f"{small_dir}/journal_lines.parquet").where("kostl IS NOT NULL").select("kostl").distinct().count()
    assert rows.count() == rows.select("kostl", "langu").distinct().count() == 2 * posted
    assert rows.where("cost_center_text <> trim(cost_center_text)").count() == 0


def test_prefixes_skip_missing_levels(spark):
    codes = spark.createDataFrame([(c,) for c in ("A", "AB1", "AB12", "AC12", "B", "A", "", None)], "code string")
    got = {r.code: (r.parent, r.path) for r in nearest_prefixes(codes, "code").collect()}
    assert got == {"A": (None, ["A"]), "AB1": ("A", ["A", "AB1"]), "AB12": ("AB1", ["A", "AB1", "AB12"]), "AC12": ("A", ["A", "AC12"]),
                   "B": (None, ["B"])}


def test_product_levels_show_texts_or_codes(spark):
    codes = spark.createDataFrame([("1", {"E": "Tools", "D": "Werkzeug"}), ("1001", {"E": "Saws"})], "code string, texts map<string, string>")
    got = {(r.code, r.langu): (r.parent, r.level, r.text, r.path) for r in md.product_levels(codes).collect()}
    assert got == {("1", "E"): (None, 1, "Tools", "Tools"), ("1", "D"): (None, 1, "Werkzeug", "Werkzeug"),
                   ("1001", "E"): ("1", 2, "Saws", "Tools > Saws"), ("1001", "D"): ("1", 2, "1001", "Werkzeug > 1001")}


def test_product_hierarchy_has_existing_parents_only(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        h = md.product_hierarchy(spark, folder).cache()
        codes = h.select(F.col("code").alias("parent")).distinct()
        assert h.where("parent IS NOT NULL").join(codes, "parent", "left_anti").count() == 0
        top = h.where("parent IS NULL AND langu = 'E'").agg(F.sum("n_materials_below")).first()[0]
        assert top == h.where("langu = 'E'").agg(F.sum("n_materials")).first()[0] > 0


def test_values_find_the_range_that_holds_them(spark):
    ranges = spark.createDataFrame([("x", "0001000000", "0001499999"), ("y", "0001500000", "0003999999")], "node string, valfrom string, valto string")
    values = spark.createDataFrame([(v,) for v in ("0001000000", "0001499999", "0001500000", "0003000000", "0004000000", "A1")], "account string")
    got = {r.account: r.node for r in interval_owner(values, "account", ranges).collect()}
    assert got == {"0001000000": "x", "0001499999": "x", "0001500000": "y", "0003000000": "y", "0004000000": None, "A1": None}
