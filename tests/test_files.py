import datetime as dt
import os
import tempfile
import time

import pytest

from strata.sources import files


def test_mapping_coerces_leniently(spark):
    df = spark.createDataFrame([("1", " 12.5 ", "true", "2024-03-01 10:00:00", ""),
                                ("0", "abc", "0", "not a time", "x")],
                               "a string, b string, c string, d string, e string")
    mapping = [files.FieldMap("a", "flag", "boolean"), files.FieldMap("b", "amount", "double"),
               files.FieldMap("c", "ok", "boolean"), files.FieldMap("d", "at", "timestamp"),
               files.FieldMap("e", "text")]
    rows = files.apply_mapping(df, mapping, tz="America/New_York").collect()
    assert rows[0].flag is True and rows[0].amount == 12.5 and rows[0].ok is True
    assert rows[0].at == dt.datetime(2024, 3, 1, 15, 0) and rows[0].text is None
    assert rows[1].flag is False and rows[1].amount is None and rows[1].at is None and rows[1].text == "x"


def test_headers_checked_and_new_files_only(spark):
    folder = tempfile.mkdtemp(prefix="strata-drop-")
    with open(f"{folder}/old.csv", "w") as fh:
        fh.write("Id,Name\n1,a\n")
    cutoff = dt.datetime.now()
    time.sleep(1.1)
    with open(f"{folder}/new.csv", "w") as fh:
        fh.write("Id,Name,Extra\n2,b,z\n")
    mapping = [files.FieldMap("Id", "id", "int"), files.FieldMap("Name", "name")]
    got = files.read_csv_drop(spark, f"{folder}/*.csv", mapping, modified_after=cutoff).collect()
    assert [(r.id, r.name, r.source_file) for r in got] == [(2, "b", "new.csv")]
    with open(f"{folder}/bad.csv", "w") as fh:
        fh.write("Id\n3\n")
    with pytest.raises(files.HeaderMismatch):
        files.read_csv_drop(spark, f"{folder}/*.csv", mapping)


def test_primary_keys_skip_includes(spark):
    rows = [("T1", "MANDT", "X", 1), ("T1", ".INCLUDE", "X", 2), ("T1", "DOC", "X", 3), ("T1", "TEXT", None, 4),
            ("T2", ".INCLU--AP", "X", 1), ("T2", "ID", "X", 2)]
    d = spark.createDataFrame(rows, "tabname string, fieldname string, keyflag string, position int")
    got = {r.tabname: r.key_columns for r in files.primary_keys(d).collect()}
    assert got == {"T1": ["MANDT", "DOC"], "T2": ["ID"]}


def test_union_shards_tags_origin_and_stamp(spark):
    root = tempfile.mkdtemp(prefix="strata-shards-")
    spark.createDataFrame([(1,)], "v int").write.parquet(f"{root}/p1/events_20240102")
    spark.createDataFrame([(2, "x")], "v int, w string").write.parquet(f"{root}/p2/events_20240103")
    got = sorted((r.v, r.w, r.origin, r.recordstamp) for r in files.union_shards(spark, root).collect())
    assert got == [(1, None, "p1", dt.datetime(2024, 1, 2)), (2, "x", "p2", dt.datetime(2024, 1, 3))]
    assert os.path.isdir(root)


def test_command_line_runner_writes_a_version(spark, small_dir):
    from strata.__main__ import main
    from strata.sources.sinks import VersionedTable
    out = tempfile.mkdtemp(prefix="strata-cli-") + "/table"
    assert main(["finance.due_dates", small_dir, out]) == 0
    assert VersionedTable(spark, out).read().count() > 0
