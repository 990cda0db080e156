import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import ads
from tests.conftest import assert_same, duck, rows_of

CASES = [
    (ads.ad_insights_upsert_latest, ads.AD_INSIGHTS_UPSERT_LATEST_SQL),
    (ads.ad_insights_upsert_nullable_keys, ads.AD_INSIGHTS_UPSERT_NULLABLE_KEYS_SQL),
    (ads.ad_insights_max_stamp_rows, ads.AD_INSIGHTS_MAX_STAMP_ROWS_SQL),
    (ads.parse_ad_actions, ads.PARSE_AD_ACTIONS_SQL),
    (ads.ad_action_totals, ads.AD_ACTION_TOTALS_SQL),
    (ads.adset_daily, ads.ADSET_DAILY_SQL),
    (ads.media_ratios, ads.MEDIA_RATIOS_SQL),
    (ads.cross_media_daily, ads.CROSS_MEDIA_DAILY_SQL),
    (ads.platform_insights_daily, ads.PLATFORM_INSIGHTS_DAILY_SQL),
    (ads.campaign_texts, ads.CAMPAIGN_TEXTS_SQL),
    (ads.reload_windows, ads.RELOAD_WINDOWS_SQL),
    (ads.campaign_insights_daily, ads.CAMPAIGN_INSIGHTS_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_upsert_is_idempotent(spark, small_dir):
    once = ads.ad_insights_upsert_latest(spark, small_dir)
    again = ads.upsert_latest_rows(once, ads._insights(spark, small_dir))
    assert rows_of(again) == rows_of(once)


def test_refresh_rewrites_only_the_window(spark, small_dir, tmp_path):
    """Earlier days keep their files, and a day that lost its rows is emptied."""
    root, as_of, want = tmp_path / "cross_media", dt.date(2024, 12, 31), ads.cross_media_daily(spark, small_dir)
    stale = want.agg(F.max("date_start")).first()[0]
    ads.refresh_cross_media(spark, small_dir, str(root), as_of)
    files = lambda: {p: p.stat().st_mtime_ns for p in root.glob("*/*.parquet")}
    before = files()
    changed = tmp_path / "changed"
    changed.mkdir()
    spark.read.parquet(f"{small_dir}/ad_insights.parquet").where(F.col("date_start") != F.lit(stale)).write.parquet(str(changed / "ad_insights.parquet"))
    spark.read.parquet(f"{small_dir}/fx_rates.parquet").write.parquet(str(changed / "fx_rates.parquet"))
    ads.refresh_cross_media(spark, str(changed), str(root), as_of)
    day = lambda path: path.parent.name.removeprefix("date_start=")
    kept = {p for p, stamp in files().items() if before.get(p) == stamp}
    assert {day(p) for p in before if day(p) < "2024-12-04"} == {day(p) for p in kept}
    assert dt.date(2024, 12, 4) <= stale
    assert rows_of(spark.read.parquet(str(root)).select(*want.columns)) == rows_of(want.where(F.col("date_start") != F.lit(stale)))


def test_breakdowns_agree_with_each_other(spark, small_dir):
    rows = ads.ad_insights_breakdowns(spark, small_dir).cache()
    assert rows.count() == rows.select("breakdown", "member", "date_start", "target_currency").distinct().count()
    totals = rows.groupBy("breakdown").agg(F.sum("impressions"), F.sum("clicks"), F.round(F.sum("spend"), 4)).collect()
    assert len(totals) == len(ads.BREAKDOWNS) and len({r[1:] for r in totals}) == 1
    one = rows.where("breakdown = 'platform'").drop("breakdown").withColumnRenamed("member", "publisher_platform")
    assert rows_of(one) == rows_of(ads.platform_insights_daily(spark, small_dir))


def test_only_numbers_count_as_action_values(spark):
    values = ["3", "1.5", "", "x", "NaN", "1d", None, " 2 "]
    actions = "[" + ",".join(f'{{"action_type": "{t}", "value": {"null" if v is None else chr(34) + v + chr(34)}}}' for v in values for t in ("a", "b")) + "]"
    df = spark.createDataFrame([(actions,), (None,), ("[]",), ("{",)], "actions string")
    assert sorted(r[0] for r in df.select(ads.action_value("actions", "a")).collect()) == [0.0, 0.0, 0.0, 6.5]
