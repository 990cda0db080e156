import datetime as dt

from pyspark.sql import functions as F

from strata.functions.columns import offset_timestamp, on_time
from strata.operators import calendar, cdc, currency, dense, hierarchy
from strata.plans import ads, finance
from strata.sources import files
from strata.sources.sinks import replace_slice
from tests.conftest import rows_of


def test_calendar_dim_attributes(spark):
    cal = {str(r.date): r for r in calendar.calendar_dim(spark, "2023-01-01", "2024-12-31").collect()}
    assert len(cal) == 731
    # 2023-01-01 is a Sunday: it opens week 1; 2024-01-01 (Monday) is in week 0.
    assert cal["2023-01-01"].week == 1 and cal["2024-01-01"].week == 0 and cal["2024-01-07"].week == 1
    assert cal["2024-01-07"].week_label == "2024-W01"
    assert cal["2024-10-01"].day_of_semester == 93 and cal["2024-07-01"].day_of_semester == 1
    assert cal["2024-02-29"].is_leap_year and not cal["2023-02-28"].is_leap_year
    assert cal["2024-12-28"].is_weekend and cal["2024-12-28"].week_start == dt.date(2024, 12, 22)


def test_attach_periods(spark, small_dir):
    from strata.plans.refdata import fiscal_calendar
    df = spark.createDataFrame([("100", dt.date(2024, 1, 15)), ("100", dt.date(2030, 1, 1))], "mandt string, d date")
    out = {r.d: r.fiscal_period for r in calendar.attach_periods(df, "d", fiscal_calendar(spark, small_dir),
                                                                 "V3", "mandt").collect()}
    assert out == {dt.date(2024, 1, 15): 10, dt.date(2030, 1, 1): None}


def test_dated_rates_cover_every_day(spark):
    rows = [("EUR", dt.date(2024, 1, 1), dt.date(2024, 1, 4), 0.9), ("EUR", dt.date(2024, 1, 4), None, 0.8)]
    df = spark.createDataFrame(rows, "iso_code string, start_date date, next_start_date date, conversion_rate double")
    out = currency.dated_rates(df, "2024-01-10", years=1).where(F.col("fcurr") == "USD")
    got = {r.date: r.rate for r in out.collect()}
    assert got[dt.date(2024, 1, 3)] == 0.9 and got[dt.date(2024, 1, 4)] == 0.8
    assert max(got) == dt.date(2025, 1, 1)


def test_fill_prices_carries_forward(spark):
    snaps = spark.createDataFrame([("M1", m) for m in (1, 2, 3, 4)], "matnr string, m int")
    hist = spark.createDataFrame([("M1", 1, 10.0)], "matnr string, m int, price double")
    cur = spark.createDataFrame([("M1", 3, 12.0)], "matnr string, m int, price double")
    got = {r.m: r.price for r in dense.fill_prices(snaps, cur, hist, ["matnr"], "m", "price").collect()}
    assert got == {1: 10.0, 2: 10.0, 3: 12.0, 4: 12.0}


def test_prefix_hierarchy(spark):
    # Made-up prefix-coded product codes: 3 + 2 + 3 characters per level.
    rows = [("001", "Drinks"), ("00101", "Juice"), ("00101001", "Orange"), ("00102", None)]
    df = spark.createDataFrame(rows, "code string, text string")
    got = {r.code: r for r in hierarchy.prefix_hierarchy(df, [3, 5, 8]).collect()}
    assert got["00101001"].level == 3 and got["00101001"].parent == "00101"
    assert got["00101001"].path == "001/00101/00101001"
    assert got["00101001"].texts == ["Drinks", "Juice", "Orange"]
    assert got["001"].parent is None and got["00102"].texts == ["Drinks", None]


def test_upsert_file_feed(spark):
    rows = [("r1", "report_123_2024.csv", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 1),
            ("r1", "report_123_2024.csv", dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 2), 2),
            ("r1", "other.csv", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), 3)]
    df = spark.createDataFrame(rows, "k string, f string, ev timestamp, ts timestamp, v int")
    got = {(r.k, r.account_id): r.v for r in cdc.upsert_file_feed(None, df, ["k"], "f", r"report_(\d+)_",
                                                                  "ts", "ev").collect()}
    assert got == {("r1", "123"): 2, ("r1", None): 3}


def test_scd2_merge(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    s0 = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "k string, v string")
    dim = cdc.scd2_merge(None, s0, ["k"], ["v"], t0)
    s1 = spark.createDataFrame([("a", "x"), ("b", "z"), ("c", None), ("d", "w")], "k string, v string")
    got = sorted((r.k, r.v, r.valid_from, r.valid_to) for r in cdc.scd2_merge(dim, s1, ["k"], ["v"], t1).collect())
    assert got == [("a", "x", t0, None), ("b", "y", t0, t1), ("b", "z", t1, None), ("c", None, t0, None),
                   ("d", "w", t1, None)]
    s2 = spark.createDataFrame([("a", "x")], "k string, v string")
    closed = cdc.scd2_merge(cdc.scd2_merge(dim, s1, ["k"], ["v"], t1), s2, ["k"], ["v"], dt.datetime(2024, 3, 1))
    assert closed.where(F.col("valid_to").isNull()).count() == 1


def test_replace_slice(spark):
    t = spark.createDataFrame([(1, "old"), (2, "old"), (None, "old")], "d int, v string")
    f = spark.createDataFrame([(2, "new"), (3, "new")], "d int, v string")
    got = sorted(rows_of(replace_slice(t, f, F.col("d") >= 2)), key=repr)
    assert sorted(got, key=repr) == sorted([(1.0, "old"), (None, "old"), (2.0, "new"), (3.0, "new")], key=repr)


def test_three_valued_on_time(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 2)), (None, dt.date(2025, 1, 1)),
                                (None, dt.date(2024, 1, 1)), (dt.date(2024, 1, 5), dt.date(2024, 1, 2))],
                               "a date, t date")
    got = [r.f for r in df.select(on_time("a", "t", "2024-06-30").alias("f")).collect()]
    assert got == [True, None, False, False]


def test_api_extract_parsing(spark):
    # Made-up landed payload: quoted numbers, JSON text and offset stamps.
    df = spark.createDataFrame([('"42"', '{"a": 1}', "2024-01-01T10:00:00+02:00", "x")],
                               "n string, j string, ts string, other string")
    out = files.parse_api_extract(df, {"n": "bigint", "j": "json:a INT", "ts": "timestamp_offset"}).first()
    assert out.n == 42 and out.j.a == 1 and out.ts == dt.datetime(2024, 1, 1, 8, 0) and out.other == "x"
    assert df.select(offset_timestamp("ts")).first()[0] == dt.datetime(2024, 1, 1, 8, 0)


def test_matching_batches(spark, small_dir):
    texts = ads.campaign_texts(spark, small_dir)
    out = ads.matching_batches(texts, size=3, bucket_rows=4).collect()
    assert sum(r.n_campaigns for r in out) == texts.count()
    assert all(r.n_campaigns <= 3 for r in out)


def test_overdue_by_customer(spark, small_dir):
    out = finance.overdue_receivables_by_customer(spark, small_dir)
    same = out.where(F.col("hwaer") == F.col("target_currency"))
    assert same.where(F.abs(F.col("overdue") - F.col("overdue_local").cast("double")) > 1e-6).count() == 0
    assert out.count() == out.select("bukrs", "kunnr", "hwaer", "target_currency").distinct().count()


def test_insights_levels(spark, small_dir):
    rows = ads.ad_insights_upsert_latest(spark, small_dir)
    camp = ads.insights_daily(rows, "campaign").agg(F.sum("impressions")).first()[0]
    ad = ads.insights_daily(rows, "ad").agg(F.sum("impressions")).first()[0]
    assert camp == ad == rows.agg(F.sum("impressions")).first()[0]


def test_changed_mappings(spark):
    cur = spark.createDataFrame([("g1", "a"), ("g1", "b"), ("g2", "c"), ("g4", "x")], "k string, v string")
    log = spark.createDataFrame([(1, "g1", "a"), (2, "g1", "b"), (2, "g1", "a"), (2, "g2", "d"), (2, "g3", "e")],
                                "run int, k string, v string")
    got = {r.k for r in ads.changed_mappings(cur, log, "k", "v").collect()}
    assert got == {"g2", "g3", "g4"}


def test_stock_on_hand(spark, small_dir):
    from strata.plans import inventory
    moves = spark.read.parquet(f"{small_dir}/stock_moves.parquet")
    extract = spark.createDataFrame([("X", "P", 5)], "matnr string, werks string, quantity int")
    out = inventory.stock_on_hand(extract, moves)
    assert out.where("matnr = 'X'").first().on_hand == 5
    assert out.count() == out.select("matnr", "werks").distinct().count()


def test_currency_factors_use_real_powers(spark):
    rows = [("100", "M", "JPY", "EUR", "79759898", 100, 1), ("100", "M", "JPY", "EUR", "79749898", 1, 1)]
    df = spark.createDataFrame(rows, "mandt string, kurst string, fcurr string, tcurr string, gdatu string, "
                                     "ffact int, tfact int")
    got = sorted((r.valid_from, r.valid_to, r.adjusted_factor)
                 for r in currency.currency_factors(df, "2025-06-30").collect())
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 12, 31), 0.0001), (dt.date(2025, 1, 1), dt.date(2025, 6, 30), 0.01)]


def test_upsert_max_stamp(spark):
    t = spark.createDataFrame([("a", None, 1, dt.datetime(2024, 1, 9)), ("b", "X", 1, dt.datetime(2024, 1, 1))],
                              "k string, c string, v int, ts timestamp")
    log = spark.createDataFrame([("a", None, 2, dt.datetime(2024, 1, 5)), ("a", None, 3, dt.datetime(2024, 1, 5)),
                                 ("a", None, 4, dt.datetime(2024, 1, 4))], "k string, c string, v int, ts timestamp")
    got = sorted((r.k, r.v) for r in cdc.upsert_max_stamp(t, log, ["k", "c"], "ts").collect())
    assert got == [("a", 2), ("a", 3), ("b", 1)]


def test_holiday_dim(spark):
    # Made-up holiday rows supplied by the caller.
    rows = [("DE", dt.date(2024, 12, 25), "Christmas Day"), ("US", dt.date(2024, 7, 4), "Independence Day")]
    df = spark.createDataFrame(rows, "country string, date date, name string")
    got = {r.country: r for r in calendar.holiday_dim(df).collect()}
    assert got["DE"].weekday == "Wednesday" and got["DE"].quarter == 4 and got["DE"].iso_week == 52
    assert got["US"].year == 2024 and not got["US"].is_weekend


def test_mask_rules(spark):
    from strata.operators.governance import mask_columns
    # Made-up contact values.
    df = spark.createDataFrame([("ann@example.test", "ABCDEFG", dt.date(1990, 5, 17), "x")],
                               "email string, code string, born date, keep string")
    out = mask_columns(df, {"email_m": ("email", "email"), "code4": ("first4", "code"),
                            "born_y": ("year", "born"), "blank": ("default", "keep")}).first()
    assert out.email_m == "*****@example.test" and out.code4 == "ABCD"
    assert out.born_y == dt.date(1990, 1, 1) and out.blank == "" and out.keep == "x"
