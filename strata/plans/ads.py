"""Advertising reports over restated daily ad report rows.

Report rows for a window are re-delivered when the platform restates it, so
every report starts from the upserted table: one row per (ad, day, country)
at its newest load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.columns import safe_div
from strata.operators import cdc, currency
from strata.operators.joins import maybe_broadcast
from strata.plans.refdata import daily_fx_rates
from strata.plans.settings import DEFAULT_CLIENT, TARGET_CURRENCIES
from strata.sources.sinks import path_exists, replace_range, write_partitioned
from strata.sources.tables import read_table

REPORT_KEY = ["ad_id", "date_start", "country"]
_LONG_MAX = 9223372036854775807

# JSON schema of the action array; numbers arrive as strings.
ACTION_SCHEMA = ("ARRAY<STRUCT<action_type: STRING, value: STRING, `1d_click`: STRING, "
                 "`7d_click`: STRING, `28d_view`: STRING>>")

# Output column -> action type summed into it.
ACTION_TOTALS = {
    "link_clicks": "link_click",
    "post_engagements": "post_engagement",
    "page_engagements": "page_engagement",
    "video_views": "video_view",
    "likes": "like",
    "comments": "comment",
    "posts": "post",
    "purchases": "onsite_conversion.purchase",
    "leads": "offsite_conversion.fb_pixel_lead",
}


def _insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_insights")


def upsert_latest_rows(target: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert report rows: newest load per key, ties to more impressions, spend, clicks."""
    order = [F.col("recordstamp"), F.col("impressions"), F.col("spend"), F.col("clicks")]
    return cdc.upsert_latest(target, rows, REPORT_KEY, order)


def ad_insights_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad, day and country at its latest loaded version (NULL country is a key value)."""
    return upsert_latest_rows(None, _insights(spark, data_dir))


def ad_insights_upsert_nullable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with a missing country keyed as UNKNOWN, replacing only on a strictly newer load.

    Applying rows in stamp order with "replace only when newer" keeps, among
    rows tied at the newest stamp, the first one applied: the one with the
    smallest impressions, then spend, then clicks (NULL smallest).
    """
    rows = _insights(spark, data_dir).withColumn("country", F.coalesce("country", F.lit("UNKNOWN")))
    order = [F.col("recordstamp"), -F.col("impressions"), -F.col("spend"),
             F.coalesce(-F.col("clicks"), F.lit(_LONG_MAX))]
    return cdc.latest_per_key(rows, REPORT_KEY, order)


def ad_insights_max_stamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row loaded at its key's newest stamp, ties and repeats kept."""
    return cdc.rows_at_max_stamp(_insights(spark, data_dir), REPORT_KEY, "recordstamp")


def parse_actions(rows: DataFrame) -> DataFrame:
    """One typed row per action element; rows without actions keep one empty row."""
    parsed = rows.select(*REPORT_KEY, F.from_json("actions", ACTION_SCHEMA).alias("__a"))
    exploded = parsed.select(*REPORT_KEY, F.posexplode_outer("__a").alias("__pos", "__e"))

    def num(field):
        return F.coalesce(F.expr(f"try_cast(__e.`{field}` AS BIGINT)"), F.lit(0).cast("bigint"))

    return exploded.select(
        *REPORT_KEY, F.coalesce(F.col("__pos"), F.lit(0)).cast("int").alias("position"),
        F.col("__e.action_type").alias("action_type"),
        num("value").alias("value"), num("1d_click").alias("click_1d"),
        num("7d_click").alias("click_7d"), num("28d_view").alias("view_28d"))


def parse_ad_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action rows of the upserted report rows."""
    return parse_actions(ad_insights_upsert_latest(spark, data_dir))


def action_totals(actions: DataFrame) -> DataFrame:
    z = F.lit(0).cast("bigint")
    return actions.groupBy("ad_id", "date_start").agg(
        *[F.coalesce(F.sum(F.when(F.col("action_type") == t, F.col("value"))), z).cast("bigint").alias(name)
          for name, t in ACTION_TOTALS.items()])


def ad_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement, reaction, conversion and video view sums per ad and day."""
    return action_totals(parse_ad_actions(spark, data_dir))


def adset_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads rolled up to ad set, country and day with cost per conversion.

    Conversions are per ad and day; they are attached to the ad's row with
    the smallest country (NULL first) so that they are counted once.
    """
    rows = ad_insights_upsert_latest(spark, data_dir)
    totals = action_totals(parse_actions(rows)).select(
        "ad_id", "date_start", (F.col("purchases") + F.col("leads")).alias("__conv"))
    w = Window.partitionBy("ad_id", "date_start").orderBy(F.col("country").asc_nulls_first())
    first = rows.withColumn("__first", F.row_number().over(w) == 1)
    joined = first.join(totals, ["ad_id", "date_start"], "left")
    conv = F.when(F.col("__first"), F.coalesce(F.col("__conv"), F.lit(0))).otherwise(F.lit(0))
    out = joined.groupBy("adset_id", "country", "date_start").agg(
        F.sum("impressions").alias("impressions"),
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"),
        F.sum("spend").alias("spend"),
        F.sum(conv).cast("bigint").alias("conversions"))
    return out.withColumn("cost_per_conversion",
                          F.when(F.col("conversions") != 0, F.col("spend") / F.col("conversions")))


def media_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPM, CTR, CPC, frequency and cost per thousand reached per campaign and month.

    Ratios are taken of the sums, never summed or averaged themselves.
    """
    rows = ad_insights_upsert_latest(spark, data_dir)
    s = rows.groupBy("campaign_id", F.trunc("date_start", "month").alias("month_start")).agg(
        F.sum("impressions").alias("impressions"),
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"),
        F.sum("spend").alias("spend"), F.sum("reach").alias("reach"))
    return s.select(
        "campaign_id", "month_start", "impressions", "clicks", "spend", "reach",
        safe_div(F.col("spend") * 1000, F.col("impressions").cast("double")).alias("cpm"),
        safe_div(F.col("clicks").cast("double"), F.col("impressions").cast("double")).alias("ctr"),
        safe_div(F.col("spend"), F.col("clicks").cast("double")).alias("cpc"),
        safe_div(F.col("impressions").cast("double"), F.col("reach").cast("double")).alias("frequency"),
        safe_div(F.col("spend") * 1000, F.col("reach").cast("double")).alias("cost_per_1000_reached"))


def cross_media_metrics(rows: DataFrame, rates: DataFrame, targets=tuple(TARGET_CURRENCIES),
                        client: str = DEFAULT_CLIENT) -> DataFrame:
    """Daily impressions, clicks and cost per campaign, country and target currency.

    Rows are first summed per day, campaign, country and account currency,
    then converted: the conversion touches one row per group and currency,
    not one per ad.
    """
    pre = rows.groupBy("date_start", "campaign_id", "country", "account_currency").agg(
        F.sum("impressions").alias("impressions"),
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"),
        F.sum("spend").alias("spend"))
    conv = currency.convert(pre, rates, "spend", "account_currency", "date_start", list(targets),
                            mandt=F.lit(client), out="cost")
    return conv.groupBy("date_start", "campaign_id", "country", "target_currency").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.when(~F.bool_or("conversion_missing"), F.sum("cost")).alias("cost"),
        F.bool_or("conversion_missing").alias("conversion_missing"))


def cross_media_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ad metrics by campaign and country in EUR and USD."""
    return cross_media_metrics(ad_insights_upsert_latest(spark, data_dir), daily_fx_rates(spark, data_dir))


def refresh_cross_media(spark: SparkSession, data_dir: str, path: str, as_of: dt.date, lookback_days: int = 28) -> None:
    """Rewrite the last ``lookback_days`` days, ``as_of`` included, of the metrics table at ``path``.

    The table is partitioned by day.  Earlier days keep their files; days of the
    window without fresh rows become empty.  The first run writes all days up to ``as_of``.
    """
    metrics = cross_media_daily(spark, data_dir)
    if path_exists(spark, path):
        replace_range(metrics, path, "date_start", as_of - dt.timedelta(days=lookback_days - 1), as_of)
    else:
        write_partitioned(metrics.where(F.col("date_start") <= F.lit(as_of)).repartition("date_start"), path, ["date_start"])


def campaign_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per campaign: its distinct names, sorted, joined with ' | '."""
    return (_insights(spark, data_dir).groupBy("campaign_id")
            .agg(F.array_join(F.array_sort(F.collect_set("campaign_name")), " | ").alias("text")))


def reload_windows(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1),
                   overlap_days: int = 3, max_lookback_days: int = 28) -> DataFrame:
    """Per ad account: the date range to fetch again on the next load."""
    asof = F.lit(as_of)
    return (_insights(spark, data_dir).groupBy("account_id")
            .agg(F.max("date_start").alias("last_day"))
            .select("account_id", "last_day",
                    F.greatest(F.date_sub("last_day", overlap_days),
                               F.date_sub(asof, max_lookback_days)).alias("reload_from"),
                    F.date_sub(asof, 1).alias("reload_to")))


LEVEL_KEYS = {"campaign": ["campaign_id"], "adset": ["campaign_id", "adset_id"],
              "ad": ["campaign_id", "adset_id", "ad_id"]}


def insights_daily(rows: DataFrame, level: str = "campaign") -> DataFrame:
    """Report rows rolled up to campaign, ad set or ad per day with a per-country array.

    Rows are summed per level, day and country first; the country array is
    then built from those sums, so each day's group holds one element per
    country and never the raw rows.
    """
    keys = LEVEL_KEYS[level]
    per_country = rows.groupBy(*keys, "date_start", "country").agg(
        F.min("account_id").alias("account_id"),
        F.sum("impressions").alias("impressions"),
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"),
        F.sum("spend").alias("spend"), F.sum("reach").alias("reach"))
    item = F.struct("country", "impressions", "clicks", "spend")
    return per_country.groupBy(*keys, "date_start").agg(
        F.min("account_id").alias("account_id"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"), F.sum("reach").alias("reach"),
        F.array_sort(F.collect_list(item)).alias("by_country"))


def campaign_insights_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign per day with totals and a per-country breakdown array."""
    return insights_daily(ad_insights_upsert_latest(spark, data_dir), "campaign")


# What a day's report rows can be broken down by.
BREAKDOWNS = {"platform": "publisher_platform", "country": "country", "account": "account_id", "campaign": "campaign_id"}
PURCHASE = "onsite_conversion.purchase"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def action_value(actions: str, action_type: str) -> Column:
    """Sum of an action type's values in one row's JSON array; missing ones and texts that are no number count 0."""
    of_type = F.filter(F.from_json(actions, ACTION_SCHEMA), lambda a: a["action_type"] == action_type)
    value = lambda a: F.when(a["value"].rlike(_NUMBER), F.coalesce(a["value"].try_cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))
    return F.coalesce(F.aggregate(of_type, F.lit(0.0), lambda total, a: total + value(a)), F.lit(0.0))


def insights_breakdowns(rows: DataFrame, rates: DataFrame, breakdowns: list[str], targets=tuple(TARGET_CURRENCIES)) -> DataFrame:
    """Delivery, spend, purchases and cost ratios per day, for several breakdowns at once.

    ``rates`` has the rates of each currency and day by target.  Rows are first
    summed per day, campaign and the breakdowns' columns together; one
    ``GROUPING SETS`` aggregation then gives every breakdown from these sums, so
    that the report rows are read and shuffled once.  Returns ``breakdown``, its
    ``member`` as text, and the measures per day and target currency.  Spend
    without a rate is left out and sets ``incomplete_conversion``.
    """
    columns = [BREAKDOWNS[b] for b in breakdowns]
    keys = list(dict.fromkeys(["campaign_id", *columns]))
    sums = rows.groupBy("date_start", "account_currency", *keys).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"),
        F.sum(action_value("actions", PURCHASE)).alias("purchases"))
    priced = sums.join(maybe_broadcast(rates), (F.col("account_currency") == F.col("fcurr")) & (F.col("date_start") == F.col("date")), "left")
    # The campaign is counted in every set, so it needs a column that no set leaves out.
    priced = priced.withColumn("counted_campaign", F.col("campaign_id"))

    def spend(target: str) -> Column:
        rate = currency.rate_into(target, "account_currency")
        return F.struct(F.lit(target).alias("target_currency"), F.sum(F.col("spend") * rate).alias("spend"),
                        F.bool_or(rate.isNull()).alias("incomplete_conversion"))

    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    grouped = priced.groupingSets([["date_start", c] for c in columns], "date_start", *columns).agg(
        F.grouping_id().alias("left_out"), F.count_distinct("counted_campaign").alias("n_campaigns"), total("impressions"), total("clicks"),
        total("purchases"), F.array(*[spend(t) for t in targets]).alias("spends"))
    # Bits of the grouping id say which columns a set leaves out, the last column lowest.
    n = len(columns)
    kept = [F.col("left_out") == (1 << n) - 1 - (1 << (n - 1 - i)) for i in range(n)]
    name, member = F.lit(None).cast("string"), F.lit(None).cast("string")
    for breakdown, column, is_kept in zip(breakdowns, columns, kept):
        name = F.when(is_kept, F.lit(breakdown)).otherwise(name)
        member = F.when(is_kept, F.col(column).cast("string")).otherwise(member)
    per_target = grouped.select(name.alias("breakdown"), member.alias("member"), "date_start", "n_campaigns", "impressions", "clicks",
                                "purchases", F.inline("spends"))
    impressions = F.col("impressions").cast("double")
    return per_target.select(
        "breakdown", "member", "date_start", "target_currency", "n_campaigns", "impressions", "clicks", "purchases", "spend",
        safe_div(F.col("clicks").cast("double"), impressions).alias("ctr"), safe_div(F.col("spend") * 1000, impressions).alias("cpm"),
        safe_div("spend", "purchases").alias("cost_per_purchase"), "incomplete_conversion")


def _breakdowns(spark: SparkSession, data_dir: str, breakdowns: list[str]) -> DataFrame:
    rates = currency.rates_by_currency(daily_fx_rates(spark, data_dir), list(TARGET_CURRENCIES), DEFAULT_CLIENT)
    return insights_breakdowns(ad_insights_upsert_latest(spark, data_dir), rates, breakdowns)


def platform_insights_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher platforms compared per day and target currency."""
    return _breakdowns(spark, data_dir, ["platform"]).drop("breakdown").withColumnRenamed("member", "publisher_platform")


def ad_insights_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery, spend and cost ratios by platform, country, account and campaign, from one aggregation."""
    return _breakdowns(spark, data_dir, list(BREAKDOWNS))


def changed_mappings(current: DataFrame, logged: DataFrame, key: str, value: str) -> DataFrame:
    """Keys whose sorted set of mapped values differs from the last logged run.

    ``logged`` holds earlier runs with a ``run`` column; only each key's last
    run is compared.  Keys new in ``current`` or gone from it count as changed.
    """
    last_run = logged.groupBy(key).agg(F.max("run").alias("__run"))
    last = (logged.join(last_run, [key]).where(F.col("run") == F.col("__run"))
            .groupBy(key).agg(F.array_sort(F.collect_set(value)).alias("__old")))
    now = current.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias("__new"))
    both = now.join(last, [key], "full")
    return both.where(~F.col("__new").eqNullSafe(F.col("__old"))).select(
        key, F.col("__old").alias("previous"), F.col("__new").alias("current"))


def matching_batches(texts: DataFrame, mapped: DataFrame | None = None, size: int = 50,
                     bucket_rows: int = 100_000, categories: list[str] | None = None) -> DataFrame:
    """Pack campaigns without a category mapping into JSON request batches of ``size``.

    Campaigns are spread over hash buckets of about ``bucket_rows`` rows and
    numbered within each bucket, so no global row numbering funnels all
    campaigns through one task and only the last batch of a bucket is not
    full.  Each batch carries its campaigns (id and text) and, optionally, the
    category list to choose from.
    """
    todo = texts if mapped is None else texts.join(mapped.select("campaign_id").distinct(),
                                                   "campaign_id", "left_anti")
    bucket = F.pmod(F.xxhash64("campaign_id"), F.lit(todo.count() // bucket_rows + 1))
    w = Window.partitionBy("__bucket").orderBy("campaign_id")
    numbered = todo.withColumn("__bucket", bucket).withColumn("__n", F.row_number().over(w) - 1)
    batched = numbered.withColumn("batch", F.concat_ws("-", F.col("__bucket").cast("string"),
                                                       F.floor(F.col("__n") / size).cast("string")))
    body = F.struct(F.array_sort(F.collect_list(F.struct("campaign_id", "text"))).alias("campaigns"),
                    F.array(*[F.lit(c) for c in (categories or [])]).alias("categories"))
    return batched.groupBy("batch").agg(F.count(F.lit(1)).alias("n_campaigns"), F.to_json(body).alias("request"))


def campaign_matching_batches(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Campaign texts packed into JSON batches for category matching."""
    return matching_batches(campaign_texts(spark, data_dir), size=size)


# ---------------------------------------------------------------- SQL of the same results (tests)

_PAYLOAD_ORDER = ("account_id DESC NULLS LAST, campaign_id DESC NULLS LAST, adset_id DESC NULLS LAST, "
                  "campaign_name DESC NULLS LAST, publisher_platform DESC NULLS LAST, "
                  "account_currency DESC NULLS LAST, impressions DESC NULLS LAST, reach DESC NULLS LAST, "
                  "clicks DESC NULLS LAST, spend DESC NULLS LAST, actions DESC NULLS LAST, "
                  "recordstamp DESC NULLS LAST")
_COLS = ("date_start, account_id, campaign_id, adset_id, ad_id, campaign_name, country, publisher_platform, "
         "account_currency, impressions, reach, clicks, spend, actions, recordstamp")

AD_INSIGHTS_UPSERT_LATEST_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id, date_start, country
      ORDER BY recordstamp DESC, impressions DESC NULLS LAST, spend DESC NULLS LAST, clicks DESC NULLS LAST,
               {_PAYLOAD_ORDER}) AS rn
  FROM ad_insights) WHERE rn = 1
"""

AD_INSIGHTS_UPSERT_NULLABLE_KEYS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT * REPLACE (coalesce(country, 'UNKNOWN') AS country) FROM ad_insights) x
QUALIFY row_number() OVER (PARTITION BY ad_id, date_start, country
    ORDER BY recordstamp DESC, impressions ASC, spend ASC, clicks ASC NULLS FIRST, {_PAYLOAD_ORDER}) = 1
"""

AD_INSIGHTS_MAX_STAMP_ROWS_SQL = """
SELECT * EXCLUDE (mx) FROM (
  SELECT *, max(recordstamp) OVER (PARTITION BY ad_id, date_start, country) AS mx FROM ad_insights)
WHERE recordstamp = mx
"""

_NUM = "coalesce(TRY_CAST(json_extract_string(actions, '$[' || i || '].\"{k}\"') AS BIGINT), 0)"

PARSE_AD_ACTIONS_SQL = f"""
WITH u AS ({AD_INSIGHTS_UPSERT_LATEST_SQL}),
p AS (SELECT *, CASE WHEN actions IS NOT NULL AND json_valid(actions) AND json_type(actions) = 'ARRAY'
                     THEN CAST(json_array_length(actions) AS BIGINT) ELSE 0 END AS n FROM u)
SELECT ad_id, date_start, country, 0 AS position, CAST(NULL AS VARCHAR) AS action_type,
       0 AS value, 0 AS click_1d, 0 AS click_7d, 0 AS view_28d
FROM p WHERE n = 0
UNION ALL
SELECT ad_id, date_start, country, CAST(i AS INTEGER) AS position,
       json_extract_string(actions, '$[' || i || '].action_type') AS action_type,
       {_NUM.format(k='value')}, {_NUM.format(k='1d_click')}, {_NUM.format(k='7d_click')},
       {_NUM.format(k='28d_view')}
FROM p, generate_series(CAST(0 AS BIGINT), n - 1) g(i) WHERE n > 0
"""

AD_ACTION_TOTALS_SQL = f"""
SELECT ad_id, date_start,
       {", ".join(f"coalesce(sum(value) FILTER (WHERE action_type = '{t}'), 0) AS {n}" for n, t in ACTION_TOTALS.items())}
FROM ({PARSE_AD_ACTIONS_SQL}) a GROUP BY ad_id, date_start
"""

ADSET_DAILY_SQL = f"""
WITH u AS ({AD_INSIGHTS_UPSERT_LATEST_SQL}),
t AS (SELECT ad_id, date_start, purchases + leads AS conv FROM ({AD_ACTION_TOTALS_SQL}) x),
f AS (SELECT u.*, row_number() OVER (PARTITION BY ad_id, date_start ORDER BY country ASC NULLS FIRST) = 1 AS first_row
      FROM u),
j AS (SELECT f.*, CASE WHEN first_row THEN coalesce(t.conv, 0) ELSE 0 END AS c
      FROM f LEFT JOIN t ON t.ad_id = f.ad_id AND t.date_start = f.date_start)
SELECT adset_id, country, date_start, sum(impressions) AS impressions, sum(coalesce(clicks, 0)) AS clicks,
       sum(spend) AS spend, CAST(sum(c) AS BIGINT) AS conversions,
       CASE WHEN sum(c) <> 0 THEN sum(spend) / sum(c) END AS cost_per_conversion
FROM j GROUP BY adset_id, country, date_start
"""

MEDIA_RATIOS_SQL = f"""
WITH s AS (SELECT campaign_id, CAST(date_trunc('month', date_start) AS DATE) AS month_start,
                  sum(impressions) AS impressions, sum(coalesce(clicks, 0)) AS clicks, sum(spend) AS spend,
                  sum(reach) AS reach
           FROM ({AD_INSIGHTS_UPSERT_LATEST_SQL}) u GROUP BY ALL)
SELECT *, CASE WHEN impressions <> 0 THEN 1000 * spend / impressions END AS cpm,
       CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN spend / clicks END AS cpc,
       CASE WHEN reach <> 0 THEN CAST(impressions AS DOUBLE) / reach END AS frequency,
       CASE WHEN reach <> 0 THEN 1000 * spend / reach END AS cost_per_1000_reached
FROM s
"""

CAMPAIGN_TEXTS_SQL = """
SELECT campaign_id, coalesce(string_agg(DISTINCT campaign_name, ' | ' ORDER BY campaign_name), '') AS text
FROM ad_insights GROUP BY campaign_id
"""

RELOAD_WINDOWS_SQL = """
SELECT account_id, max(date_start) AS last_day,
       greatest(CAST(max(date_start) - INTERVAL 3 DAY AS DATE), DATE '2024-12-04') AS reload_from,
       DATE '2024-12-31' AS reload_to
FROM ad_insights GROUP BY account_id
"""

CAMPAIGN_INSIGHTS_DAILY_SQL = f"""
WITH c AS (SELECT campaign_id, date_start, country, min(account_id) AS account_id, sum(impressions) AS impressions,
                  sum(coalesce(clicks, 0)) AS clicks, sum(spend) AS spend, sum(reach) AS reach
           FROM ({AD_INSIGHTS_UPSERT_LATEST_SQL}) u GROUP BY campaign_id, date_start, country)
SELECT campaign_id, date_start, min(account_id) AS account_id, sum(impressions) AS impressions,
       sum(clicks) AS clicks, sum(spend) AS spend, sum(reach) AS reach,
       list({{'country': country, 'impressions': impressions, 'clicks': clicks, 'spend': spend}}
            ORDER BY country ASC NULLS FIRST) AS by_country
FROM c GROUP BY campaign_id, date_start
"""


def _cross_media_sql() -> str:
    from strata.plans.refdata import DAILY_FX_RATES_SQL
    return f"""
WITH d AS ({DAILY_FX_RATES_SQL}),
u AS ({AD_INSIGHTS_UPSERT_LATEST_SQL}),
t AS (SELECT unnest(['EUR', 'USD']) AS target_currency),
j AS (SELECT u.*, t.target_currency,
             CASE WHEN u.account_currency = t.target_currency THEN 1.0 ELSE d.rate END AS r
      FROM u CROSS JOIN t LEFT JOIN d ON d.mandt = '100' AND d.kurst = 'M' AND d.fcurr = u.account_currency
        AND d.tcurr = t.target_currency AND d.date = u.date_start AND d.fcurr <> d.tcurr)
SELECT date_start, campaign_id, country, target_currency, sum(impressions) AS impressions,
       sum(coalesce(clicks, 0)) AS clicks,
       CASE WHEN bool_or(r IS NULL) THEN NULL ELSE sum(spend * r) END AS cost,
       bool_or(r IS NULL) AS conversion_missing
FROM j GROUP BY date_start, campaign_id, country, target_currency
"""


CROSS_MEDIA_DAILY_SQL = _cross_media_sql()


def _platform_insights_sql() -> str:
    from strata.plans.refdata import DAILY_FX_RATES_SQL
    return f"""
WITH r AS (SELECT fcurr, tcurr, date, rate FROM ({DAILY_FX_RATES_SQL}) d WHERE mandt = '100' AND kurst = 'M' AND fcurr <> tcurr),
i AS (SELECT *, coalesce(list_sum(list_transform(
          list_filter(CAST(from_json(coalesce(actions, '[]'), '["JSON"]') AS JSON[]), lambda a: a->>'action_type' = 'onsite_conversion.purchase'),
          lambda a: coalesce(TRY_CAST(a->>'value' AS DOUBLE), 0))), 0) AS bought
      FROM ({AD_INSIGHTS_UPSERT_LATEST_SQL}) x),
p AS (SELECT i.*, t, CASE WHEN account_currency = t THEN 1.0 ELSE rate END AS fx
      FROM i CROSS JOIN (VALUES ('EUR'), ('USD')) c(t) LEFT JOIN r ON fcurr = account_currency AND tcurr = t AND date = date_start),
s AS (SELECT publisher_platform, date_start, t AS target_currency, count(DISTINCT campaign_id) AS n_campaigns, sum(impressions) AS impressions,
             coalesce(sum(clicks), 0) AS clicks, sum(bought) AS purchases, sum(spend * fx) AS spend, bool_or(fx IS NULL) AS incomplete
      FROM p GROUP BY ALL)
SELECT publisher_platform, date_start, target_currency, n_campaigns, impressions, clicks, purchases, spend,
       clicks / nullif(impressions, 0) AS ctr, 1000 * spend / nullif(impressions, 0) AS cpm, spend / nullif(purchases, 0) AS cost_per_purchase, incomplete
FROM s
"""


PLATFORM_INSIGHTS_DAILY_SQL = _platform_insights_sql()
