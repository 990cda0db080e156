import datetime as dt

from pyspark.sql import functions as F

from strata.plans import service, sourcing, weather


def test_as_of_join_picks_valid_score(spark):
    # Made-up vendor scores and purchase items.
    scores = spark.createDataFrame([("V1", dt.date(2024, 1, 1), 80.0), ("V1", dt.date(2024, 6, 1), 30.0)],
                                   "lifnr string, score_date date, esg_score double")
    perf = spark.createDataFrame([("1", "10", "V1", True, True, True), ("2", "10", "V1", False, True, False)],
                                 "ebeln string, ebelp string, lifnr string, on_time boolean, in_full boolean, "
                                 "otif boolean")
    items = spark.createDataFrame([("1", "10", dt.date(2024, 2, 1)), ("2", "10", dt.date(2024, 7, 1))],
                                  "ebeln string, ebelp string, bedat date")
    got = {r.esg_band: r.n_items for r in sourcing.sustainable_sourcing(perf, items, scores, "2024-12-31").collect()}
    assert got == {"high": 1, "low": 1}


def test_point_in_polygon(spark):
    square = [{"lon": 0.0, "lat": 0.0}, {"lon": 2.0, "lat": 0.0}, {"lon": 2.0, "lat": 2.0}, {"lon": 0.0, "lat": 2.0}]
    tri = [{"lon": 3.0, "lat": 0.0}, {"lon": 5.0, "lat": 0.0}, {"lon": 4.0, "lat": 3.0}]
    polys = spark.createDataFrame([("sq", square), ("tri", tri)],
                                  "polygon_id string, vertices array<struct<lon:double,lat:double>>")
    pts = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.5, 1.0), ("c", 4.0, 1.0), ("d", 4.9, 2.5)],
                                "point_id string, lon double, lat double")
    got = {(r.point_id, r.polygon_id) for r in weather.locate_points(pts, polys, cell_size=1.0).collect()}
    assert got == {("a", "sq"), ("c", "tri")}


def test_weather_daily_fill_and_weekly(spark):
    t0 = dt.datetime(2024, 1, 1)
    obs = [("P", t0 + dt.timedelta(hours=h), t0 + dt.timedelta(hours=h), t0 + dt.timedelta(hours=h), float(h))
           for h in range(24)]
    run = dt.datetime(2024, 1, 2)
    fc = [("P", dt.datetime(2024, 1, 3) + dt.timedelta(hours=h), run, dt.datetime(2023, 12, 31), 1.0)
          for h in range(24)]
    fc += [("P", dt.datetime(2024, 1, 4) + dt.timedelta(hours=h), run, dt.datetime(2023, 12, 31), 1.0)
           for h in range(5)]
    df = spark.createDataFrame(obs + fc, "place string, reading_time timestamp, forecast_time timestamp, "
                                         "created_time timestamp, temp double")
    daily = weather.weather_daily(df)
    got = {(str(r.date), r.source): (r.min_temp, r.max_temp) for r in daily.collect()}
    assert got == {("2024-01-01", "OBSERVED"): (0.0, 23.0), ("2024-01-03", "FORECAST"): (1.0, 1.0)}
    filled = weather.seasonal_fill(daily, "2024-01-01", "2024-01-04")
    assert filled.count() == 4
    assert filled.where(F.col("source") == "ESTIMATED").count() == 2
    assert weather.weather_weekly(daily).first().n_days == 2


def test_email_performance(spark):
    first = dt.datetime(2024, 3, 2, 5)  # 23:00 the day before at UTC-6
    events = spark.createDataFrame(
        [(1, "sent", "a", first), (1, "sent", "b", first), (1, "sent", "c", first), (1, "bounce", "b", first), (1, "open", "a", first),
         (1, "open", "a", first), (1, "click", None, first), (1, "unsubscribe", "c", first), (2, "bounce", "a", None)],
        "job_id long, event_type string, subscriber string, event_time timestamp")
    got = {r.job_id: tuple(r)[1:] for r in service.email_performance(events).collect()}
    third = 100 / 3
    assert got[1][:9] == (dt.date(2024, 3, 1), 3, 2, 1, 1, 0, 1, 1, 2)
    assert all(abs(a - b) < 1e-9 for a, b in zip(got[1][9:], (2 * third, 50.0, 0.0, third, third)))
    assert got[2] == (None, 0, 0, 0, 0, 0, 1, 0, 0, None, None, None, None, None)
