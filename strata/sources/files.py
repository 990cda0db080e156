"""File ingest: CSV drops, date-sharded tables and data dictionaries.

These readers turn landed files into typed DataFrames.  Listing is done with
the Hadoop file system API and reading with Spark's file sources, so the
rows themselves are parsed on the executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.sinks import _fs


@dataclass(frozen=True)
class FieldMap:
    """A mapped column: source header, target name and target type."""
    source: str
    target: str
    type: str = "string"


def list_files(spark: SparkSession, pattern: str, modified_after: dt.datetime | None = None) -> list[str]:
    """Files matching a glob ``pattern``, optionally only those modified after a time."""
    fs, hpath = _fs(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    out = []
    for st in statuses:
        if st.isDirectory():
            continue
        if modified_after is not None and st.getModificationTime() <= modified_after.timestamp() * 1000:
            continue
        out.append(st.getPath().toString())
    return sorted(out)


def missing_headers(spark: SparkSession, files: list[str], mapping: list[FieldMap],
                    sep: str = ",") -> dict[str, list[str]]:
    """Per file, the mapped source columns its header lacks (extra columns are allowed)."""
    needed = [m.source for m in mapping]
    out = {}
    for f in files:
        header = spark.read.option("header", True).option("sep", sep).csv(f).columns
        lacking = [c for c in needed if c not in header]
        if lacking:
            out[f] = lacking
    return out


def _coerce(c: Column, type_name: str, tz: str | None) -> Column:
    t = type_name.lower()
    if t == "string":
        return F.when(c != "", c)
    text = F.nullif(F.trim(c), F.lit(""))
    if t in ("boolean", "bool"):
        v = F.lower(text)
        return F.when(v.isin("1", "true", "t", "yes", "y"), True).when(v.isin("0", "false", "f", "no", "n"), False)
    if t == "timestamp":
        ts = F.try_to_timestamp(text)
        return F.to_utc_timestamp(ts, tz) if tz else ts
    if t == "date":
        return F.try_to_date(text)
    return text.try_cast(t)


def apply_mapping(df: DataFrame, mapping: list[FieldMap], tz: str | None = None) -> DataFrame:
    """Rename and type the mapped columns leniently and drop the rest.

    Empty strings become NULL, numbers and dates that do not parse become
    NULL, booleans accept 0/1 and true/false, and local timestamps are moved
    from ``tz`` to UTC.
    """
    return df.select(*[_coerce(F.col(f"`{m.source}`"), m.type, tz).alias(m.target) for m in mapping])


class HeaderMismatch(ValueError):
    """A landed file lacks mapped columns."""


def read_csv_drop(spark: SparkSession, pattern: str, mapping: list[FieldMap],
                  modified_after: dt.datetime | None = None, tz: str | None = None,
                  sep: str = ",") -> DataFrame:
    """Read the CSV files (plain or compressed) landed after ``modified_after``.

    Headers are checked first: a file lacking a mapped column rejects the
    drop.  Columns are mapped and typed, and each row gets the file name, the
    file's modification time and the load stamp.
    """
    files = list_files(spark, pattern, modified_after)
    if not files:
        return spark.createDataFrame([], ", ".join(
            [f"{m.target} {m.type}" for m in mapping] + ["source_file STRING", "file_time TIMESTAMP",
                                                          "loaded_at TIMESTAMP"]))
    bad = missing_headers(spark, files, mapping, sep)
    if bad:
        raise HeaderMismatch(f"files lack mapped columns: {bad}")
    raw = spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE").csv(files)
    tagged = raw.select("*", F.col("_metadata.file_name").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("file_time"))
    typed = tagged.select(*[_coerce(F.col(f"`{m.source}`"), m.type, tz).alias(m.target) for m in mapping],
                          "source_file", "file_time")
    return typed.withColumn("loaded_at", F.current_timestamp())


def union_shards(spark: SparkSession, root: str, prefix: str = "events_") -> DataFrame:
    """Union date-sharded tables ``root/<origin>/<prefix>YYYYMMDD`` across origins.

    Each row is tagged with its origin folder and takes its record stamp
    from the shard suffix.  Origins whose schemas differ are aligned by name.
    """
    fs, hpath = _fs(spark, root)
    origins = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    parts = []
    for origin in origins:
        df = spark.read.parquet(f"{root.rstrip('/')}/{origin}/{prefix}*")
        path = F.col("_metadata.file_path")
        suffix = F.regexp_extract(path, rf"/{prefix}(\d{{8}})/", 1)
        parts.append(df.select("*", F.lit(origin).alias("origin"),
                               F.try_to_timestamp(F.nullif(suffix, F.lit("")), F.lit("yyyyMMdd")).alias("recordstamp")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def primary_keys(dictionary: DataFrame) -> DataFrame:
    """Key columns per table from a data dictionary (tabname, fieldname, keyflag, position).

    Key flag ``X`` marks a key field; include structures (``.INCLUDE``,
    ``.INCLU--AP`` and similar) are not columns and are left out.  Keys come
    out in field position order.
    """
    keys = dictionary.where((F.col("keyflag") == "X") & ~F.col("fieldname").startswith(".INCLU"))
    return keys.groupBy("tabname").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "fieldname"))),
                    lambda s: s["fieldname"]).alias("key_columns"))


def parse_api_extract(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Type a landed API payload whose values arrived as text.

    ``types`` maps column -> ``json:<DDL schema>``, ``timestamp_offset``, or a
    Spark type name.  Surrounding quotes are stripped; JSON is parsed with
    its schema; offset stamps go to UTC; other values are cast leniently.
    Unlisted columns pass unchanged.
    """
    from strata.functions.columns import offset_timestamp, strip_quotes
    out = []
    for c in df.columns:
        t = types.get(c)
        if t is None:
            out.append(F.col(c))
        elif t.startswith("json:"):
            out.append(F.from_json(F.trim(F.col(c)), t[len("json:"):]).alias(c))
        elif t == "timestamp_offset":
            out.append(offset_timestamp(c).alias(c))
        else:
            out.append(F.nullif(strip_quotes(c), F.lit("")).try_cast(t).alias(c))
    return df.select(*out)


def key_counts(keys: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Check dictionary keys against the tables: add ``n_rows`` and ``n_keys``, the number of different key values.

    ``keys`` has one row per table with ``tabname`` and ``key_columns``.  Fewer
    keys than rows means copies, or that the dictionary lists too few columns.
    """
    counts = None
    for row in keys.collect():  # one row per table
        found = tables[row["tabname"]].select(F.struct(*row["key_columns"]).alias("key")).agg(
            F.lit(row["tabname"]).alias("tabname"), F.count("*").alias("n_rows"), F.count_distinct("key").alias("n_keys"))
        counts = found if counts is None else counts.unionByName(found)
    return keys if counts is None else keys.join(counts, "tabname")
