import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import finance, inventory, sales
from strata.sources.sinks import LoadRejected, VersionedTable
from strata.sources.tables import read_table
from tests.conftest import rows_of


def test_current_state_rewrite_is_stable(spark, small_dir):
    root = tempfile.mkdtemp(prefix="strata-state-")
    sales.write_order_items_state(spark, small_dir, root)
    first = VersionedTable(spark, root).read()
    sales.write_order_items_state(spark, small_dir, root)
    assert rows_of(VersionedTable(spark, root).read()) == rows_of(first)


def test_period_ledger_incremental_replaces_touched_periods(spark, small_dir):
    lines = read_table(spark, small_dir, "journal_lines")
    path = tempfile.mkdtemp(prefix="strata-ledger-") + "/ledger"
    finance.write_period_ledger(lines, path)
    full = rows_of(spark.read.parquet(path))
    # Rerun only the lines of two periods: every other period stays as it was.
    some = lines.where((F.year("budat") == 2024) & F.month("budat").isin(3, 4))
    finance.write_period_ledger(some, path)
    assert rows_of(spark.read.parquet(path)) == full


def test_monthly_totals_incremental(spark, small_dir):
    moves = read_table(spark, small_dir, "stock_moves")
    path = tempfile.mkdtemp(prefix="strata-moves-") + "/totals"
    inventory.write_monthly_totals(moves, path)
    full = rows_of(spark.read.parquet(path))
    inventory.write_monthly_totals(moves.where(F.trunc("budat_mkpf", "month") == "2024-06-01"), path)
    assert rows_of(spark.read.parquet(path)) == full


def test_conflicting_keys_reject_the_load(spark, small_dir):
    lines = read_table(spark, small_dir, "journal_lines")
    # Made-up conflict: one line copied with a different amount under the same key.
    one = lines.limit(1)
    clash = lines.unionByName(one.withColumn("dmbtr", (F.col("dmbtr") + 1).cast("decimal(15,2)")))
    root = tempfile.mkdtemp(prefix="strata-load-")
    with pytest.raises(LoadRejected):
        finance.load_journal_lines(clash, root)
    assert VersionedTable(spark, root).current_version() is None


def test_key_check_writes_report_and_fails_on_repeats(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="strata-keys-")
    report = finance.journal_key_check(spark, odd_dir)
    if report.isEmpty():
        finance.check_journal_keys(spark, odd_dir, root)
    else:
        with pytest.raises(LoadRejected):
            finance.check_journal_keys(spark, odd_dir, root)
    assert VersionedTable(spark, root).current_version() == 1


def test_identity_lookup_and_processed_marks(spark, small_dir):
    from strata.plans import contacts
    base = tempfile.mkdtemp(prefix="strata-ids-")
    contacts.write_identity_lookup(spark, small_dir, f"{base}/lookup", f"{base}/contacts")
    marked = VersionedTable(spark, f"{base}/contacts").read()
    keyed = contacts.keyed_contacts(read_table(spark, small_dir, "contacts")).select("id").distinct().count()
    assert marked.where("is_processed").select("id").distinct().count() >= keyed
    assert VersionedTable(spark, f"{base}/lookup").read().count() > 0


def test_snapshot_sync_removes_absent_ids(spark, small_dir):
    from strata.operators import cdc
    from strata.plans import crm
    ext = read_table(spark, small_dir, "opportunities")
    synced = crm.opportunities_snapshot_sync(spark, small_dir)
    keep = synced.select("opportunity_id").orderBy("opportunity_id").limit(3)
    out = cdc.sync_snapshot(synced, ext, "opportunity_id", "system_modstamp", crm._tie_order(), source_ids=keep)
    assert {r.opportunity_id for r in out.collect()} == {r.opportunity_id for r in keep.collect()}


def test_merge_rerun_after_interrupted_write(spark, small_dir):
    import datetime as dt
    import os
    from strata.operators import cdc
    log = read_table(spark, small_dir, "order_item_log")
    root = tempfile.mkdtemp(prefix="strata-merge-")
    table = VersionedTable(spark, root)
    cut = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    table.write(cdc.current_state(log.where(F.col("recordstamp") < F.lit(cut)), sales.ITEM_KEY))
    # An interrupted merge: a version folder with part files but no commit marker.
    os.makedirs(f"{root}/version-000002-deadbeef")
    with open(f"{root}/version-000002-deadbeef/part-00000.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    assert table.current_version() == 1
    sales.merge_order_items(spark, root, log)
    assert table.current_version() == 3
    assert rows_of(table.read()) == rows_of(sales.order_items_current_state(spark, small_dir))


def test_materialize_with_derived_partitions(spark, small_dir):
    from strata.sources.sinks import materialize
    base = tempfile.mkdtemp(prefix="strata-mat-")
    lines = read_table(spark, small_dir, "journal_lines")
    v = materialize(lines, f"{base}/by_month", partition="budat", grain="month", cluster=["bukrs", "belnr"])
    out = VersionedTable(spark, f"{base}/by_month").read()
    assert v == 1 and out.count() == lines.count()
    assert out.where(F.col("budat_month") != F.trunc("budat", "month")).count() == 0
    moves = read_table(spark, small_dir, "stock_moves").withColumn("doc", F.col("mblnr").cast("bigint"))
    materialize(moves, f"{base}/by_range", partition="doc", grain=1000)
    ranged = VersionedTable(spark, f"{base}/by_range").read()
    assert ranged.where(F.col("doc_1000") != F.floor(F.col("doc") / 1000) * 1000).count() == 0


def test_versions_beyond_six_digits(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="strata-versions-"))
    table.write(spark.range(1), number=999_999)
    table.write(spark.range(2), number=1_000_000)
    assert table.current_version() == 1_000_000 and table.read().count() == 2


def test_clustered_files_hold_separate_ranges(spark, small_dir):
    """A filtered read finds its rows in fewer files than without clustering."""
    from strata.sources.sinks import materialize
    base = tempfile.mkdtemp(prefix="strata-cluster-")
    lines = read_table(spark, small_dir, "journal_lines").repartition(6)
    materialize(lines, f"{base}/plain")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        materialize(lines, f"{base}/clustered", cluster=["hkont", "belnr"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    account = lines.groupBy("hkont").count().orderBy("count", "hkont").first().hkont
    files = {}
    for name in ("plain", "clustered"):
        table = VersionedTable(spark, f"{base}/{name}").read().withColumn("file", F.input_file_name())
        assert table.count() == lines.count()
        bounds = table.groupBy("file").agg(F.min("hkont").alias("low"), F.max("hkont").alias("high"))
        files[name] = bounds.where(F.lit(account).between(F.col("low"), F.col("high"))).count()
    assert files["clustered"] < files["plain"]
