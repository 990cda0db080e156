import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import ads, sales
from strata.sources.sinks import AppendLog, VersionedTable
from strata.sources.tables import read_table
from strata.streaming import changes, daily, files, upserts
from tests.conftest import assert_same, duck, rows_of

CASES = [
    (changes.order_items_stream_changes, changes.ORDER_ITEMS_STREAM_CHANGES_SQL),
    (upserts.stream_ad_insights_upsert, upserts.STREAM_AD_INSIGHTS_UPSERT_SQL),
    (files.stream_event_files, files.STREAM_EVENT_FILES_SQL),
    (daily.stream_web_events_daily, daily.STREAM_WEB_EVENTS_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_changes_survive_restart_in_any_split(spark, small_dir):
    log = read_table(spark, small_dir, "order_item_log")
    landing = tempfile.mkdtemp(prefix="strata-landing-")
    folder = f"{landing}/order_item_log.parquet"
    os.makedirs(folder)
    stamps = sorted(r[0] for r in log.select("recordstamp").distinct().collect())
    mid = stamps[len(stamps) // 2]
    work = tempfile.mkdtemp(prefix="strata-stream-")
    # First landing: the older half, written as two files.
    log.where(F.col("recordstamp") < mid).repartition(2).write.mode("append").parquet(folder)
    changes.run_change_stream(spark, landing, f"{work}/state", f"{work}/ck", max_files_per_trigger=1)
    # Restart after more files landed, including the tied boundary stamp.
    log.where(F.col("recordstamp") >= mid).repartition(3).write.mode("append").parquet(folder)
    changes.run_change_stream(spark, landing, f"{work}/state", f"{work}/ck", max_files_per_trigger=1)
    got = changes.state_view(VersionedTable(spark, f"{work}/state").read())
    live = got.where(~F.col("deleted")).drop("deleted")
    assert rows_of(live) == rows_of(sales.order_items_current_state(spark, small_dir))


def test_new_checkpoint_on_an_existing_table_loses_nothing(spark, small_dir):
    log = read_table(spark, small_dir, "order_item_log")
    work = tempfile.mkdtemp(prefix="strata-stream-")
    for i, part in enumerate(log.randomSplit([0.5, 0.5], seed=1)):
        part.write.parquet(f"{work}/landing{i}/order_item_log.parquet")
        changes.run_change_stream(spark, f"{work}/landing{i}", f"{work}/state", f"{work}/checkpoint{i}")
    live = changes.state_view(VersionedTable(spark, f"{work}/state").read()).where(~F.col("deleted")).drop("deleted")
    assert rows_of(live) == rows_of(sales.order_items_current_state(spark, small_dir))


def test_a_batch_is_appended_once(spark):
    log = AppendLog(spark, tempfile.mkdtemp(prefix="strata-log-"))
    assert [log.append(b, spark.range(2)) for b in ("a.0", "a.0", "b.0")] == [True, False, True]
    assert log.read().count() == 4


def test_replayed_batch_changes_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="strata-upsert-")
    table = VersionedTable(spark, f"{work}/t")
    rows = read_table(spark, small_dir, "ad_insights")
    table.write(upserts.cdc.upsert_touched(None, rows, ads.REPORT_KEY, upserts._order()), number=0)
    again = upserts.cdc.upsert_touched(table.read(), rows, ads.REPORT_KEY, upserts._order())
    assert rows_of(again) == rows_of(table.read())


def test_late_rows_counted_aside(spark, small_dir):
    work = tempfile.mkdtemp(prefix="strata-daily-")
    daily.run_daily_stream(spark, small_dir, work)
    checked = daily.with_arrival_check(read_table(spark, small_dir, "web_events"))
    n_late = checked.where(~F.col("on_time")).count()
    got = daily.late_counts(spark, work).agg(F.sum("n_late")).first()[0] or 0
    assert got == n_late


def test_file_missing_a_column_is_rejected(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="strata-landing-")
    folder = f"{landing}/web_events.parquet"
    events = read_table(spark, small_dir, "web_events")
    events.coalesce(1).write.parquet(f"{folder}/good")
    events.drop("traffic_source").limit(5).coalesce(1).write.parquet(f"{folder}/bad")
    work = tempfile.mkdtemp(prefix="strata-files-")
    # The stream reads one flat folder: copy both files into it.
    flat = f"{landing}/flat/web_events.parquet"
    os.makedirs(flat)
    for sub in ("good", "bad"):
        for f in os.listdir(f"{folder}/{sub}"):
            if f.endswith(".parquet"):
                with open(f"{folder}/{sub}/{f}", "rb") as src, open(f"{flat}/{sub}-{f}", "wb") as dst:
                    dst.write(src.read())
    files.run_event_file_stream(spark, f"{landing}/flat", f"{work}/raw", f"{work}/rej", f"{work}/ck")
    raw = AppendLog(spark, f"{work}/raw").read()
    rejected = AppendLog(spark, f"{work}/rej").read()
    assert raw.count() == events.count()
    assert rejected.count() == 5
    assert rejected.select("missing").distinct().first()[0] == "traffic_source"


def test_daily_stream_counts_files_in_any_order_once(spark, small_dir):
    events = read_table(spark, small_dir, "web_events")
    landing = tempfile.mkdtemp(prefix="strata-landing-")
    folder = f"{landing}/web_events.parquet"
    os.makedirs(folder)
    cut = events.approxQuantile("event_timestamp", [0.5], 0.0)[0]
    work = tempfile.mkdtemp(prefix="strata-daily-")
    # Newer events land first, then the older ones and some of the newer ones again.
    events.where(F.col("event_timestamp") >= cut).repartition(2).write.mode("append").parquet(folder)
    daily.run_daily_stream(spark, landing, work, max_files_per_trigger=1)
    events.where(F.col("event_timestamp") < cut).repartition(2).write.mode("append").parquet(folder)
    events.where(F.col("event_timestamp") >= cut).limit(50).write.mode("append").parquet(folder)
    daily.run_daily_stream(spark, landing, work, max_files_per_trigger=1)
    got = daily.daily_metrics(daily.user_days(spark, work))
    checked = daily.with_arrival_check(events).where(F.col("on_time")).drop("on_time", "event_time", "event_day")
    want = daily.with_arrival_check(checked.dropDuplicates()).groupBy("event_day", "event_name").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_pseudo_id").alias("users"))
    assert rows_of(got) == rows_of(want)


def test_ad_upsert_stream_in_any_split(spark, small_dir):
    rows = read_table(spark, small_dir, "ad_insights")
    landing = tempfile.mkdtemp(prefix="strata-landing-")
    folder = f"{landing}/ad_insights.parquet"
    os.makedirs(folder)
    work = tempfile.mkdtemp(prefix="strata-ads-")
    # Later loads land first: the upsert must not depend on arrival order.
    rows.where(F.col("recordstamp") >= "2024-07-01").repartition(2).write.mode("append").parquet(folder)
    upserts.run_ad_upsert_stream(spark, landing, f"{work}/t", f"{work}/ck", max_files_per_trigger=1)
    rows.where(F.col("recordstamp") < "2024-07-01").repartition(3).write.mode("append").parquet(folder)
    upserts.run_ad_upsert_stream(spark, landing, f"{work}/t", f"{work}/ck", max_files_per_trigger=1)
    got = VersionedTable(spark, f"{work}/t").read()
    assert rows_of(got.select(*rows.columns)) == rows_of(ads.ad_insights_upsert_latest(spark, small_dir))
