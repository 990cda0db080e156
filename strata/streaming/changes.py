"""Continuous application of the order item change log, with tombstones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cdc
from strata.plans.sales import ITEM_KEY
from strata.session import run_dir
from strata.sources.sinks import VersionedTable
from strata.streaming.common import BatchNames, run_until_caught_up, stream_table

STATE_COLUMNS = ["mandt", "vbeln", "posnr", "matnr", "werks", "kwmeng", "netwr", "waerk", "erdat", "abgru",
                 "arktx", "recordstamp"]


def _order():
    return [F.col("recordstamp"), cdc.flag_rank("operation_flag")]


def apply_change_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold one batch of change rows into the state of winning log rows.

    The state keeps each key's winning raw row (flags included), so folding
    batches in any split gives exactly the winners of the whole log.
    """
    clean = batch
    for k in ITEM_KEY:
        clean = clean.where(F.col(k).isNotNull())
    return cdc.upsert_touched(state, clean, ITEM_KEY, _order(), null_safe=False)


def state_view(state: DataFrame) -> DataFrame:
    """Current-state rows with a ``deleted`` tombstone flag."""
    gone = (F.col("operation_flag") == "D") | F.coalesce(F.col("is_deleted"), F.lit(False))
    return state.select(*STATE_COLUMNS, F.coalesce(gone, F.lit(False)).alias("deleted"))


def run_change_stream(spark: SparkSession, data_dir: str, state_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Apply every change file landed so far to the state table at ``state_root``."""
    table, names = VersionedTable(spark, state_root), BatchNames(spark, checkpoint)

    def fold(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(names.of(batch_id)):
            return
        previous = table.read() if table.current_version() is not None else None
        table.write(apply_change_batch(previous, batch), batch=names.of(batch_id))

    stream = stream_table(spark, data_dir, "order_item_log", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(fold), checkpoint)


def order_items_stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order item log into a current-state table that keeps tombstones."""
    root = run_dir(spark, "order_item_stream")
    run_change_stream(spark, data_dir, f"{root}/state", f"{root}/checkpoint")
    return state_view(VersionedTable(spark, f"{root}/state").read())


def _stream_sql() -> str:
    from strata.plans.sales import ORDER_ITEMS_WINNERS_SQL
    cols = ", ".join(STATE_COLUMNS)
    return (f"SELECT {cols}, coalesce(operation_flag = 'D', false) OR coalesce(is_deleted, false) AS deleted "
            f"FROM ({ORDER_ITEMS_WINNERS_SQL}) w")


ORDER_ITEMS_STREAM_CHANGES_SQL = _stream_sql()
