"""Ad platform feeds: targeting audiences, ad server logs, category match
responses, targeting criteria and ads beside sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.columns import sunday_week_start
from strata.operators.joins import maybe_broadcast

# JSON schema of an ad set's targeting specification.
TARGETING_SCHEMA = ("STRUCT<flexible_spec: ARRAY<STRUCT<interests: ARRAY<STRUCT<id: STRING, name: STRING>>>>, "
                    "custom_audiences: ARRAY<STRUCT<id: STRING, name: STRING, subtype: STRING>>>")

# JSON schema of a category match response.
MATCH_SCHEMA = "ARRAY<STRUCT<campaign: STRING, category: STRING>>"


def targeting_audiences(adsets: DataFrame) -> DataFrame:
    """Interest, custom and lookalike audiences of each ad set from its targeting JSON.

    ``adsets``: (adset_id, targeting).  One row per ad set and audience.
    """
    t = adsets.select("adset_id", F.from_json("targeting", TARGETING_SCHEMA).alias("t"))
    interests = t.select("adset_id", F.explode_outer(F.flatten(F.col("t.flexible_spec.interests"))).alias("a")) \
        .where(F.col("a").isNotNull()).select("adset_id", F.lit("interest").alias("audience_type"),
                                              F.col("a.id").alias("audience_id"), F.col("a.name").alias("audience_name"))
    custom = t.select("adset_id", F.explode("t.custom_audiences").alias("a")).select(
        "adset_id", F.when(F.upper(F.col("a.subtype")) == "LOOKALIKE", "lookalike").otherwise("custom")
        .alias("audience_type"), F.col("a.id").alias("audience_id"), F.col("a.name").alias("audience_name"))
    return interests.unionByName(custom)


def ad_log_daily(log: DataFrame, campaigns: DataFrame, kind: str) -> DataFrame:
    """Daily ad server metrics per campaign from click, impression or activity logs.

    ``log``: (event_time, campaign_id, event_count, viewable, billable,
    conversions_post_click, conversions_post_view, revenue_nanos); money is
    in nanos (10^-9).  The campaign lookup is broadcast after a size check.
    """
    day = F.to_date("event_time")
    z = F.lit(0)
    agg = log.groupBy(day.alias("date"), "campaign_id").agg(
        F.coalesce(F.sum("event_count"), z).alias(f"{kind}"),
        F.coalesce(F.sum(F.when(F.col("viewable"), F.col("event_count"))), z).alias("viewable"),
        F.coalesce(F.sum(F.when(F.col("billable"), F.col("event_count"))), z).alias("billable"),
        F.coalesce(F.sum("conversions_post_click"), z).alias("post_click_conversions"),
        F.coalesce(F.sum("conversions_post_view"), z).alias("post_view_conversions"),
        (F.sum("revenue_nanos").cast("double") / F.lit(1e9)).alias("revenue"))
    return agg.join(maybe_broadcast(campaigns.select("campaign_id", "campaign_name")), "campaign_id", "left")


def validate_matches(responses: DataFrame, campaigns: DataFrame, categories: DataFrame) -> DataFrame:
    """Parse category match responses and label unknown campaigns and categories.

    ``responses``: (batch, response) with a JSON array of {campaign:
    "source::id", category}.  Unparsable responses give no rows.
    """
    parsed = responses.select("batch", F.explode(F.from_json("response", MATCH_SCHEMA)).alias("m"))
    parts = F.split(F.col("m.campaign"), "::", 2)
    rows = parsed.select("batch", F.get(parts, 0).alias("source"),
                         F.get(parts, 1).cast("bigint").alias("campaign_id"), F.col("m.category").alias("category"))
    known_c = campaigns.select("campaign_id", F.lit(True).alias("__kc")).distinct()
    known_k = categories.select("category", F.lit(True).alias("__kk")).distinct()
    j = rows.join(known_c, "campaign_id", "left").join(maybe_broadcast(known_k), "category", "left")
    status = (F.when(F.col("__kc").isNull(), "UNKNOWN_CAMPAIGN").when(F.col("__kk").isNull(), "UNKNOWN_CATEGORY")
              .otherwise("OK"))
    return j.select("batch", "source", "campaign_id", "category", status.alias("status"))


def targeting_criteria(criteria: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Latest snapshot of each ad group's audience and keyword criteria, resolved to category text.

    ``criteria``: (ad_group_id, snapshot_date, criterion_type, criterion_id,
    keyword); ``taxonomy``: (criterion_id, category_text).
    """
    w = Window.partitionBy("ad_group_id")
    latest = criteria.withColumn("__last", F.max("snapshot_date").over(w)).where(
        F.col("snapshot_date") == F.col("__last")).drop("__last")
    audiences = latest.where(F.col("criterion_type") == "AUDIENCE").join(taxonomy, "criterion_id", "left") \
        .select("ad_group_id", "criterion_type", F.col("category_text").alias("text"))
    keywords = latest.where(F.col("criterion_type") == "KEYWORD").select(
        "ad_group_id", "criterion_type", F.col("keyword").alias("text"))
    return audiences.unionByName(keywords)


def ads_vs_sales(ads_daily: DataFrame, sales_daily: DataFrame, mapping: DataFrame) -> DataFrame:
    """Weekly ad metrics beside non-cancelled sales by product category and country.

    Both sides are aggregated to (week, category, country) before the full
    outer join, so neither side multiplies the other.  Ad cost arrives in
    micros.  ``ads_daily``: (date, campaign_id, country, impressions, clicks,
    cost_micros); ``sales_daily``: (date, category, country, net_value,
    cancelled); ``mapping``: (campaign_id, category).
    """
    ads = (ads_daily.join(maybe_broadcast(mapping), "campaign_id", "inner")
           .groupBy(sunday_week_start("date").alias("week_start"), "category", "country")
           .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                (F.sum("cost_micros").cast("double") / F.lit(1e6)).alias("ad_cost")))
    sales = (sales_daily.where(~F.coalesce(F.col("cancelled"), F.lit(False)))
             .groupBy(sunday_week_start("date").alias("week_start"), "category", "country")
             .agg(F.sum("net_value").alias("sales_value")))
    return ads.join(sales, ["week_start", "category", "country"], "full")
