"""Stream sources and the run helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strata.sources.schemas import DDL
from strata.sources.sinks import _fs
from strata.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` below ``data_dir`` as a file stream with its declared schema.

    A table is a folder of files or a single file; a single file is read by
    streaming its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    fs, hpath = _fs(spark, path)
    reader = spark.readStream.schema(DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


class BatchNames:
    """Names of a stream's micro-batches: the stream's own id and the batch number.

    Numbers start again at 0 with a new checkpoint, so a number alone would make
    a sink take the first batches of a new stream for replays of an old one.
    Spark keeps the stream's id in its checkpoint, where restarts find it.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.path = f"{checkpoint}/metadata"
        self.stream: str | None = None

    def of(self, batch_id: int) -> str:
        if self.stream is None:
            self.stream = self.spark.read.schema("id STRING").json(self.path).first()["id"].replace("-", "")
        return f"{self.stream}.{batch_id}"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the stream with ``availableNow``, wait until it has processed all input."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
