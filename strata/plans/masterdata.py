"""Master data reports: materials, cost centers and the product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.hierarchy import nearest_prefixes
from strata.operators.masterdata import LANGUAGES, EntityView, coded_texts, entity_view, text_in
from strata.sources.tables import read_table

MATERIAL = EntityView(
    ("matnr", "mtart", "meins", "prodh", "mhdhb", "n_plants", "last_price_month", "min_price", "max_price"),
    {"material_text": ("MATNR", "matnr"), "product_text": ("PRODH", "prodh")})
COST_CENTER = EntityView(("kostl", "first_posting", "last_posting", "n_lines"), {"cost_center_text": ("KOSTL", "kostl")})


def with_latest_prices(materials: DataFrame) -> DataFrame:
    """Add the number of plants with prices, and the range of unit prices of the last month that has any."""
    months = F.transform("prices", lambda p: p["month_start"])
    last = F.array_max(months)
    units = F.transform(F.filter("prices", lambda p: p["month_start"] == last),
                        lambda p: F.try_divide(p["stprs"].cast("double"), p["peinh"].cast("double")))
    plants = F.array_distinct(F.filter(F.transform("prices", lambda p: p["werks"]), lambda w: w.isNotNull()))
    return materials.select("*", F.coalesce(F.array_size(plants), F.lit(0)).cast("long").alias("n_plants"), last.alias("last_price_month"),
                            F.array_min(units).alias("min_price"), F.array_max(units).alias("max_price"))


def material_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials per language: attributes, own and product group text, and latest prices."""
    rows = with_latest_prices(read_table(spark, data_dir, "materials"))
    return entity_view(rows, read_table(spark, data_dir, "coded_objects"), MATERIAL).select(
        "matnr", "langu", "mtart", "meins", "prodh", "mhdhb", "material_text", "product_text", "n_plants", "last_price_month",
        "min_price", "max_price")


def cost_center_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost centers that the ledger posts to, per language: text, first and last posting, and number of lines."""
    used = read_table(spark, data_dir, "journal_lines").where("kostl IS NOT NULL").groupBy("kostl").agg(
        F.min("budat").alias("first_posting"), F.max("budat").alias("last_posting"),
        F.count_distinct("mandt", "bukrs", "gjahr", "belnr", "buzei").alias("n_lines"))
    return entity_view(used, read_table(spark, data_dir, "coded_objects"), COST_CENTER)


def product_levels(codes: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Place of each product code in its hierarchy, per language.

    ``codes`` has ``code`` and ``texts`` by language.  A code's parent is the
    longest other code that it starts with, so a missing middle level is skipped
    and no parent is named that does not exist.  ``path_codes`` and ``path_texts``
    run from the top to the code itself; a missing text shows as the code.
    """
    steps = nearest_prefixes(codes.select("code"), "code").select("code", "parent", F.posexplode("path").alias("step", "ancestor"))
    named = (steps.join(codes.select(F.col("code").alias("ancestor"), "texts"), "ancestor")
             .withColumn("langu", F.explode(F.array(*[F.lit(lang) for lang in languages])))
             .withColumn("text", F.coalesce(text_in("texts", "langu"), "ancestor")))
    paths = named.groupBy("code", "parent", "langu").agg(F.array_sort(F.collect_list(F.struct("step", "ancestor", "text"))).alias("steps"))
    return paths.select(
        "code", "langu", "parent", F.size("steps").alias("level"), F.element_at("steps", -1)["text"].alias("text"),
        F.transform("steps", lambda s: s["ancestor"]).alias("path_codes"), F.transform("steps", lambda s: s["text"]).alias("path_texts"),
        F.array_join(F.transform("steps", lambda s: s["text"]), " > ").alias("path"))


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product hierarchy per language, with the number of materials directly at and below each code."""
    codes = coded_texts(read_table(spark, data_dir, "coded_objects"), "PRODH").withColumnRenamed("object_key", "code")
    levels = product_levels(codes)
    direct = read_table(spark, data_dir, "materials").groupBy(F.col("prodh").alias("code")).agg(F.count("*").alias("n"))
    below = (levels.where(F.col("langu") == LANGUAGES[0]).select("code", F.explode("path_codes").alias("ancestor")).join(direct, "code")
             .groupBy(F.col("ancestor").alias("code")).agg(F.sum("n").alias("n_materials_below")))
    zero = F.lit(0).cast("long")
    return levels.join(direct, "code", "left").join(below, "code", "left").select(
        *levels.columns, F.coalesce("n", zero).alias("n_materials"), F.coalesce("n_materials_below", zero).alias("n_materials_below"))


MATERIAL_MASTER_SQL = """
WITH t AS (SELECT DISTINCT object_type, object_key, x.langu, nullif(trim(x.descript), '') AS text
           FROM (SELECT object_type, object_key, unnest(texts) AS x FROM coded_objects)),
p AS (SELECT matnr, unnest(prices) AS x FROM materials),
l AS (SELECT matnr, max(x.month_start) AS last, count(DISTINCT x.werks) AS n FROM p GROUP BY matnr),
u AS (SELECT p.matnr, min(x.stprs / x.peinh) AS lo, max(x.stprs / x.peinh) AS hi
      FROM p JOIN l ON l.matnr = p.matnr AND x.month_start = last GROUP BY p.matnr)
SELECT m.matnr, g.langu, m.mtart, m.meins, m.prodh, m.mhdhb, a.text AS material_text, b.text AS product_text,
       coalesce(l.n, 0) AS n_plants, l.last AS last_price_month, u.lo AS min_price, u.hi AS max_price
FROM materials m CROSS JOIN (VALUES ('E'), ('D')) g(langu)
LEFT JOIN t a ON a.object_type = 'MATNR' AND a.object_key = m.matnr AND a.langu = g.langu
LEFT JOIN t b ON b.object_type = 'PRODH' AND b.object_key = m.prodh AND b.langu = g.langu
LEFT JOIN l ON l.matnr = m.matnr LEFT JOIN u ON u.matnr = m.matnr
"""
