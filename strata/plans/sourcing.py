"""Sustainable sourcing: vendor delivery KPIs beside the ESG score valid on the purchase date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cdc import validity_ranges
from strata.operators.joins import as_of_join


def score_validity(scores: DataFrame, as_of) -> DataFrame:
    """Vendor scores (lifnr, score_date, esg_score, ...) with validity ranges until the next score."""
    return validity_ranges(scores, ["lifnr"], "score_date", as_of)


def sustainable_sourcing(performance: DataFrame, items: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    """Per vendor and ESG band: items, on-time and in-full shares, with the score valid at order date.

    ``performance`` is the per-item vendor performance, ``items`` the order
    items (for the order date), ``scores`` the supplied vendor scores.
    """
    perf = performance.join(items.select("ebeln", "ebelp", "bedat").dropDuplicates(["ebeln", "ebelp"]),
                            ["ebeln", "ebelp"], "inner")
    scored = as_of_join(perf, score_validity(scores, as_of), ["lifnr"], "bedat")
    band = (F.when(F.col("esg_score") >= 70, "high").when(F.col("esg_score") >= 40, "medium")
            .when(F.col("esg_score").isNotNull(), "low"))
    return scored.groupBy("lifnr", band.alias("esg_band")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.avg(F.col("esg_score")).alias("avg_esg_score"),
        F.avg(F.col("on_time").cast("double")).alias("on_time_share"),
        F.avg(F.col("in_full").cast("double")).alias("in_full_share"),
        F.avg(F.col("otif").cast("double")).alias("otif_share"))
