"""Session helpers.

The library never creates a session behind the caller's back; these helpers
build one with the settings the jobs are designed for and resolve the shared
working folder used for checkpoints and intermediate tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  Dates and timestamps are UTC; AQE re-plans joins
# at run time (broadcasting small shuffle outputs, splitting skewed partitions
# and coalescing small ones).  Set spark.sql.shuffle.partitions generously for
# large inputs (input bytes / 128 MB is a good start): AQE coalesces what is
# too many, but cannot split what is too few except for skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (stream checkpoints, versioned
    tables, iterative hierarchy walks) write below this folder, which must be
    reachable from every executor.  It is read from the session and never
    invented: an unset value is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use :func:`shared_dir`."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/strata/{label}/{uuid.uuid4().hex}"
