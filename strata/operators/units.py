"""Unit of measure conversion.

A unit converts to its dimension's base unit as
``base = value * numerator / denominator * 10^exponent + offset``.
Converting between units of different dimensions gives an error status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Unit -> (dimension, numerator, denominator, power of ten, additive offset).
UNITS = {
    "EA": ("COUNT", 1, 1, 0, 0.0), "PC": ("COUNT", 1, 1, 0, 0.0), "DZ": ("COUNT", 12, 1, 0, 0.0),
    "KG": ("MASS", 1, 1, 0, 0.0), "G": ("MASS", 1, 1, -3, 0.0), "T": ("MASS", 1, 1, 3, 0.0),
    "LB": ("MASS", 45359237, 1, -8, 0.0),
    "M3": ("VOLUME", 1, 1, 0, 0.0), "L": ("VOLUME", 1, 1, -3, 0.0), "ML": ("VOLUME", 1, 1, -6, 0.0),
    "M": ("LENGTH", 1, 1, 0, 0.0), "CM": ("LENGTH", 1, 1, -2, 0.0), "KM": ("LENGTH", 1, 1, 3, 0.0),
    "FT": ("LENGTH", 3048, 1, -4, 0.0),
    "K": ("TEMPERATURE", 1, 1, 0, 0.0), "CEL": ("TEMPERATURE", 1, 1, 0, 273.15),
}


def unit_table(spark: SparkSession, units: dict | None = None) -> DataFrame:
    table = UNITS if units is None else units
    return spark.createDataFrame(
        [(u, d, n, den, e, o) for u, (d, n, den, e, o) in sorted(table.items())],
        "unit STRING, dimension STRING, numerator BIGINT, denominator BIGINT, exponent INT, offset DOUBLE")


def convert_units(df: DataFrame, quantity: str, from_unit: str, to_unit: str,
                  units: DataFrame | None = None, out: str = "converted_quantity") -> DataFrame:
    """Convert ``quantity`` from the ``from_unit`` column's unit to the ``to_unit`` column's.

    Adds ``out`` and ``conversion_status`` (``OK``, or ``ERROR`` for unknown
    units and unlike dimensions, where ``out`` is NULL).  The unit table is
    small and broadcast twice.
    """
    spark = df.sparkSession
    u = unit_table(spark) if units is None else units
    src = F.broadcast(u.select(*[F.col(c).alias(f"__f_{c}") for c in u.columns]))
    dst = F.broadcast(u.select(*[F.col(c).alias(f"__t_{c}") for c in u.columns]))
    j = (df.join(src, F.col(from_unit) == F.col("__f_unit"), "left")
         .join(dst, F.col(to_unit) == F.col("__t_unit"), "left"))
    base = (F.col(quantity).cast("double") * F.col("__f_numerator") / F.col("__f_denominator")
            * F.pow(F.lit(10.0), F.col("__f_exponent")) + F.col("__f_offset"))
    target = ((base - F.col("__t_offset")) * F.col("__t_denominator") / F.col("__t_numerator")
              / F.pow(F.lit(10.0), F.col("__t_exponent")))
    ok = F.col("__f_dimension").isNotNull() & (F.col("__f_dimension") == F.col("__t_dimension"))
    res = (j.withColumn(out, F.when(ok, target))
           .withColumn("conversion_status", F.when(ok, "OK").otherwise("ERROR")))
    return res.drop(*[c for c in res.columns if c.startswith("__f_") or c.startswith("__t_")])
