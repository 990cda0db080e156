"""Reading raw tables from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import DDL


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``data_dir`` with its declared schema.

    Tables without a declared schema are read with the file's own schema.
    Column pruning and filter pushdown reach the Parquet scan either way.
    """
    reader = spark.read
    if name in DDL:
        reader = reader.schema(DDL[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).journal_lines``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
