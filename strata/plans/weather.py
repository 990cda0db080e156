"""External signals: postcode location in polygons, weather series and search trends.

Inputs are supplied tables (postcode centroids, polygons as vertex arrays,
weather readings, search-interest series); all work is DataFrame code.
Point-in-polygon is a planar ray-casting test evaluated as a higher-order
array expression after a grid-cell equi join, so each point is tested only
against polygons whose bounding box shares its cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import monday_week_start
from strata.sources.sinks import write_partitioned


def _cells(lon_lo, lon_hi, lat_lo, lat_hi, size):
    xs = F.sequence(F.floor(lon_lo / size).cast("int"), F.floor(lon_hi / size).cast("int"))
    ys = F.sequence(F.floor(lat_lo / size).cast("int"), F.floor(lat_hi / size).cast("int"))
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.concat_ws(":", x, y))))


def locate_points(points: DataFrame, polygons: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Polygons containing each point: points (point_id, lon, lat), polygons (polygon_id, vertices).

    ``vertices`` is an array of struct(lon, lat), the ring not repeating its
    first vertex.  One row per point and containing polygon.
    """
    v = F.col("vertices")
    poly = polygons.select(
        "polygon_id", "vertices",
        F.explode(_cells(F.array_min(F.transform(v, lambda p: p["lon"])),
                         F.array_max(F.transform(v, lambda p: p["lon"])),
                         F.array_min(F.transform(v, lambda p: p["lat"])),
                         F.array_max(F.transform(v, lambda p: p["lat"])), cell_size)).alias("__cell"))
    pts = points.withColumn("__cell", F.concat_ws(":", F.floor(F.col("lon") / cell_size).cast("int"),
                                                  F.floor(F.col("lat") / cell_size).cast("int")))
    j = pts.join(poly, "__cell", "inner")
    nxt = F.concat(F.slice(v, 2, F.size(v)), F.slice(v, 1, 1))
    edges = F.arrays_zip(v.alias("a"), nxt.alias("b"))
    x, y = F.col("lon"), F.col("lat")

    def crosses(e):
        a, b = e["a"], e["b"]
        straddles = (a["lat"] > y) != (b["lat"] > y)
        x_at = (b["lon"] - a["lon"]) * (y - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
        return F.when(straddles & (x < x_at), 1).otherwise(0)

    hits = F.aggregate(F.transform(edges, crosses), F.lit(0), lambda acc, c: acc + c)
    return j.where(hits % 2 == 1).select("point_id", "polygon_id").distinct()


def weather_daily(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Daily minimum and maximum temperature per place.

    Readings are (place, reading_time, forecast_time, created_time, temp).
    Observed rows have forecast time equal to creation time; forecasts use
    the place's latest run and only days with readings in ``min_hours`` hours.  Observed
    days win over forecast days.
    """
    day = F.to_date("reading_time")
    observed = readings.where(F.col("forecast_time") == F.col("created_time")).groupBy(
        "place", day.alias("date")).agg(F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))
    fc = readings.where(F.col("forecast_time") != F.col("created_time"))
    latest = fc.groupBy("place").agg(F.max("created_time").alias("__run"))
    fc = fc.join(latest, "place").where(F.col("created_time") == F.col("__run"))
    forecast = (fc.groupBy("place", day.alias("date"))
                .agg(F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                     F.count_distinct(F.hour("reading_time")).alias("__hours"))
                .where(F.col("__hours") >= min_hours).drop("__hours"))
    forecast = forecast.join(observed.select("place", "date"), ["place", "date"], "left_anti")
    return (observed.withColumn("source", F.lit("OBSERVED"))
            .unionByName(forecast.withColumn("source", F.lit("FORECAST"))))


def seasonal_fill(daily: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Fill missing days per place with the mean of the same month and day, labelled ESTIMATED."""
    places = daily.select("place").distinct()
    span = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    grid = places.select("place", F.explode(span).alias("date"))
    missing = grid.join(daily.select("place", "date"), ["place", "date"], "left_anti")
    md = F.date_format("date", "MM-dd")
    means = daily.groupBy("place", md.alias("__md")).agg(
        F.avg("min_temp").alias("min_temp"), F.avg("max_temp").alias("max_temp"))
    filled = missing.withColumn("__md", md).join(means, ["place", "__md"], "left").drop("__md")
    return daily.unionByName(filled.withColumn("source", F.lit("ESTIMATED")))


def write_daily(daily: DataFrame, path: str) -> None:
    """Write daily weather partitioned by month; a rerun replaces the months that it has and keeps the others."""
    months = daily.withColumn("month_start", F.trunc("date", "month")).repartition("month_start")
    write_partitioned(months, path, ["month_start"])


def weather_weekly(daily: DataFrame) -> DataFrame:
    """Monday-week averages and extremes per place."""
    return daily.groupBy("place", monday_week_start("date").alias("week_start")).agg(
        F.avg("min_temp").alias("avg_min_temp"), F.avg("max_temp").alias("avg_max_temp"),
        F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"),
        F.count(F.lit(1)).alias("n_days"))


def trend_series(interest: DataFrame, terms: DataFrame) -> DataFrame:
    """Weekly search interest (term, week, value) labelled with country and product category."""
    return interest.join(F.broadcast(terms.select("term", "country", "category")), "term", "left")

