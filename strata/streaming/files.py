"""Exactly-once ingestion of landed web event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_dir
from strata.sources.schemas import schema
from strata.sources.sinks import AppendLog
from strata.streaming.common import BatchNames, run_until_caught_up, stream_table


def missing_columns(spark: SparkSession, path: str, required: list[str]) -> list[str]:
    """Declared columns a landed file does not have (reads the file footer only)."""
    have = set(spark.read.parquet(path).columns)
    return [c for c in required if c not in have]


def run_event_file_stream(spark: SparkSession, data_dir: str, raw_root: str, reject_root: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append each new event file to the raw table once, tagged with its file name.

    Files lacking a declared column are not loaded; their rows go to the
    reject table with the missing columns named.
    """
    declared = schema("web_events").fieldNames()
    raw, rejects = AppendLog(spark, raw_root), AppendLog(spark, reject_root)
    names = BatchNames(spark, checkpoint)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = [r.p for r in batch.select(F.col("__path").alias("p")).distinct().collect()]
        bad = {p: missing_columns(spark, p, declared) for p in files}
        bad = {p: m for p, m in bad.items() if m}
        rows = batch.where(~F.col("__path").isin(list(bad))) if bad else batch
        raw.append(names.of(batch_id), rows.drop("__path"))
        if bad:
            held = batch.where(F.col("__path").isin(list(bad))).withColumn(
                "missing", F.create_map(*[x for p, m in bad.items() for x in (F.lit(p), F.lit(",".join(m)))])
                [F.col("__path")])
            rejects.append(names.of(batch_id), held.drop("__path"))

    stream = stream_table(spark, data_dir, "web_events", max_files_per_trigger).select(
        *declared, F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("__path"))
    run_until_caught_up(stream.writeStream.foreachBatch(ingest), checkpoint)


def stream_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed web event row once, with the name of the file it came from."""
    root = run_dir(spark, "event_files")
    run_event_file_stream(spark, data_dir, f"{root}/raw", f"{root}/rejects", f"{root}/checkpoint")
    return AppendLog(spark, f"{root}/raw").read()


STREAM_EVENT_FILES_SQL = "SELECT *, 'web_events.parquet' AS source_file FROM web_events"
