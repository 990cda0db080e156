"""Writing tables: versioned atomic replace, partitioned writes, load checks.

There is no table format with transactions here, so a table that is replaced
as a whole is kept as a folder of numbered versions.  A version is visible only
once Spark's job commit has written its ``_SUCCESS`` marker, so a failed or
interrupted write is never read and the next attempt simply takes a higher
number.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _children(spark: SparkSession, root: str) -> list[str]:
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


class VersionedTable:
    """A table folder holding ``version-NNNNNN-<token>`` sub-folders.

    Each write goes to a fresh folder; a version counts once Spark's commit
    has written ``_SUCCESS`` in it.  Streaming writers pass the name of the
    micro-batch, which becomes the token and makes a replayed batch detectable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self, committed: bool) -> list[tuple[int, str]]:
        out = []
        for name in _children(self.spark, self.root):
            if not name.startswith(_PREFIX):
                continue
            number = int(name[len(_PREFIX):].split("-")[0])
            path = f"{self.root}/{name}"
            if committed and not path_exists(self.spark, f"{path}/_SUCCESS"):
                continue
            out.append((number, path))
        return sorted(out)

    def current_version(self) -> int | None:
        entries = self._entries(committed=True)
        return entries[-1][0] if entries else None

    def has_batch(self, batch: str) -> bool:
        return any(path.endswith(f"-{batch}") for _, path in self._entries(committed=True))

    def path_of(self, version: int | None = None) -> str:
        entries = self._entries(committed=True)
        if version is not None:
            entries = [e for e in entries if e[0] == version]
        if not entries:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return entries[-1][1]

    def read(self, version: int | None = None, schema: str | None = None) -> DataFrame:
        """Read the newest committed version (or ``version``).

        Pass ``schema`` for partitioned tables so partition values such as
        zero-padded ids keep their declared type instead of an inferred one.
        """
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(version))

    def write(self, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, number: int | None = None, batch: str | None = None) -> int:
        """Write ``df`` as version ``number`` (default: the next one) and return it."""
        if number is None:
            existing = self._entries(committed=False)
            number = (existing[-1][0] if existing else 0) + 1
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{_PREFIX}{number:06d}-{batch or uuid.uuid4().hex[:8]}")
        return number


class AppendLog:
    """Append-only table written in parts, one part per named micro-batch.

    Writing a batch that already has a committed part is a no-op, so a
    replayed micro-batch appends nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = VersionedTable(spark, root)
        self.spark = spark

    def append(self, batch: str, df: DataFrame) -> bool:
        if self.versions.has_batch(batch):
            return False
        self.versions.write(df, batch=batch)
        return True

    def read(self, schema: str | None = None) -> DataFrame:
        paths = [p for _, p in self.versions._entries(committed=True)]
        if not paths:
            raise FileNotFoundError(f"no committed part under {self.versions.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      replace_touched_only: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    With ``replace_touched_only`` only the partitions present in ``df`` are
    overwritten (dynamic partition overwrite): an incremental run that
    recomputes some periods leaves every other period as it was.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic" if replace_touched_only else "static")
       .partitionBy(*partition_by)
       .parquet(path))


def replace_range(fresh: DataFrame, path: str, column: str, low, high) -> None:
    """Replace the partitions of ``column`` from ``low`` to ``high`` of the table at ``path`` by rows of ``fresh``.

    Only these partitions are written: others keep their files.  A partition of
    the range that has no fresh rows is overwritten with no rows.  Running it
    again gives the same table.  ``column`` is a date or text that partitions the table.
    """
    spark = fresh.sparkSession
    inside = fresh.where(F.col(column).between(F.lit(low), F.lit(high))).repartition(column).persist()
    try:
        filled = {str(r[0]) for r in inside.select(column).distinct().collect()}
        write_partitioned(inside, path, [column])
        empty = spark.createDataFrame([], inside.drop(column).schema)
        for name in _children(spark, path):
            value = name.removeprefix(f"{column}=")
            if value != name and str(low) <= value <= str(high) and value not in filled:
                empty.write.mode("overwrite").parquet(f"{path}/{name}")
    finally:
        inside.unpersist()


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring in two or more rows, with row and distinct-row counts.

    ``n_distinct`` compares whole rows with NULL equal to NULL.  The work is
    two partial aggregations, so a hot key is combined map-side before it is
    shuffled.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") > 1)
            .select(*keys, F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint")))


class LoadRejected(RuntimeError):
    """Raised when a load check fails; nothing has been written."""


def require_empty(report: DataFrame, message: str) -> None:
    """Fail when ``report`` has any row (reads at most one row)."""
    if not report.isEmpty():
        raise LoadRejected(message)


def replace_slice(target: DataFrame, fresh: DataFrame, in_slice) -> DataFrame:
    """The target with the rows of a slice replaced by fresh rows.

    ``in_slice`` is a predicate (a lookback window, one source system...);
    rows where it is NULL count as outside the slice.  Write the result as a
    new version so partitions that became empty disappear.
    """
    inside = F.coalesce(in_slice, F.lit(False))
    return target.where(~inside).unionByName(fresh.where(inside), allowMissingColumns=True)


def partition_value(column: str, grain: str | int):
    """Derived partition value: a time grain (hour, day, month, year) or an integer range width."""
    c = F.col(column)
    if isinstance(grain, int):
        return (F.floor(c / F.lit(grain)) * F.lit(grain)).cast("bigint")
    if grain == "hour":
        return F.date_trunc("hour", c)
    if grain == "day":
        return F.to_date(c)
    if grain in ("month", "year"):
        return F.trunc(F.to_date(c), grain)
    raise ValueError(f"unknown partition grain {grain}")


def materialize(df: DataFrame, root: str, partition: str | None = None, grain: str | int | None = None,
                cluster: list[str] | None = None) -> int:
    """Full refresh of a table as a new atomic version.

    ``partition`` with ``grain`` adds a derived partition column
    ``<partition>_<grain>`` (time grain or integer range).  ``cluster`` deals
    rows out by ranges of these columns and sorts them, so that files hold
    separate ranges and a filtered read skips most of them by their statistics.
    Returns the version number.
    """
    parts = None
    if partition is not None:
        name = f"{partition}_{grain}" if grain is not None else partition
        if grain is not None:
            df = df.withColumn(name, partition_value(partition, grain))
        parts = [name]
    if cluster:
        df = df.repartitionByRange(*(parts or []), *cluster)
    return VersionedTable(df.sparkSession, root).write(df, partition_by=parts, sort_within=cluster and [*(parts or []), *cluster])
