"""Streaming daily web event metrics with a late-arrival lookback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date_of_micros
from strata.session import run_dir
from strata.sources.schemas import schema
from strata.sources.sinks import AppendLog
from strata.streaming.common import BatchNames, run_until_caught_up, stream_table

LOOKBACK_DAYS = 3


def with_arrival_check(events: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Add ``event_day`` (UTC), ``event_time`` and ``on_time``.

    A row is on time when it arrived before the end of its event day plus
    ``lookback_days``; the test depends only on the row itself, so the
    stream and the batch form agree on every row.
    """
    day = utc_date_of_micros(F.col("event_timestamp"))
    deadline = (F.unix_date(day).cast("bigint") + 1 + lookback_days) * F.lit(86_400_000_000)
    return (events.withColumn("event_day", day)
            .withColumn("event_time", F.timestamp_micros("event_timestamp"))
            .withColumn("on_time", F.unix_micros("collected_at") < deadline))


def daily_metrics(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("event_day", "event_name").agg(
        F.sum("n").cast("bigint").alias("n_events"), F.count(F.lit(1)).alias("users"))


def run_daily_stream(spark: SparkSession, data_dir: str, root: str, lookback_days: int = LOOKBACK_DAYS,
                     max_files_per_trigger: int | None = None) -> None:
    """Log events per day and visitor as they land, on-time and late ones apart.

    Whether a row is on time depends on the row alone, so files may land in any
    order.  Each batch is read once and appends its distinct rows as digests, with
    the number of copies; it touches nothing written before.  Repeats across
    batches fall together when the log is read.
    """
    declared = schema("web_events").fieldNames()
    events, names = AppendLog(spark, f"{root}/events"), BatchNames(spark, f"{root}/checkpoint")

    def log(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("on_time", "event_day", "event_name", "user_pseudo_id", F.xxhash64(*declared).alias("row_digest"))
        events.append(names.of(batch_id), rows.agg(F.count("*").alias("copies")))

    checked = with_arrival_check(stream_table(spark, data_dir, "web_events", max_files_per_trigger), lookback_days)
    run_until_caught_up(checked.writeStream.foreachBatch(log), f"{root}/checkpoint")


def user_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct on-time events per day, event name and visitor, logged so far."""
    return (AppendLog(spark, f"{root}/events").read().where("on_time").drop("on_time", "copies").distinct()
            .groupBy("event_day", "event_name", "user_pseudo_id").agg(F.count(F.lit(1)).alias("n")))


def late_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped as too late, per event day and name."""
    return AppendLog(spark, f"{root}/events").read().where("NOT on_time").groupBy("event_day", "event_name").agg(
        F.sum("copies").alias("n_late"))


def stream_web_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event counts and distinct users from the event stream, late rows excluded."""
    root = run_dir(spark, "web_daily_stream")
    run_daily_stream(spark, data_dir, root)
    return daily_metrics(user_days(spark, root))


STREAM_WEB_EVENTS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_events),
t AS (SELECT *, CAST(make_timestamp(event_timestamp) AS DATE) AS event_day FROM d)
SELECT event_day, event_name, count(*) AS n_events, count(DISTINCT user_pseudo_id) AS users
FROM t WHERE epoch_us(collected_at) < (CAST(epoch(CAST(event_day AS TIMESTAMP)) AS BIGINT) + 4 * 86400) * 1000000
GROUP BY event_day, event_name
"""
