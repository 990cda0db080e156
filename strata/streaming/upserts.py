"""Streaming upsert of restated ad report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cdc
from strata.plans.ads import REPORT_KEY
from strata.session import run_dir
from strata.sources.sinks import VersionedTable
from strata.streaming.common import BatchNames, run_until_caught_up, stream_table


def _order():
    return [F.col("recordstamp"), F.col("impressions"), F.col("spend"), F.col("clicks")]


def run_ad_upsert_stream(spark: SparkSession, data_dir: str, target_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Upsert every landed ad report file into the table at ``target_root``."""
    table, names = VersionedTable(spark, target_root), BatchNames(spark, checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(names.of(batch_id)):
            return
        previous = table.read() if table.current_version() is not None else None
        table.write(cdc.upsert_touched(previous, batch, REPORT_KEY, _order()), batch=names.of(batch_id))

    stream = stream_table(spark, data_dir, "ad_insights", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(upsert), checkpoint)


def stream_ad_insights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad report rows streamed into the upserted report table."""
    root = run_dir(spark, "ad_upsert_stream")
    run_ad_upsert_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint")
    return VersionedTable(spark, f"{root}/table").read()


def _upsert_sql() -> str:
    from strata.plans.ads import AD_INSIGHTS_UPSERT_LATEST_SQL
    return AD_INSIGHTS_UPSERT_LATEST_SQL


STREAM_AD_INSIGHTS_UPSERT_SQL = _upsert_sql()
