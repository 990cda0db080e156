"""Calendars: day spines, fiscal calendars and holiday enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def day_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
              name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(name))


def _clamped_date(year, month, day):
    first = F.make_date(year, month, F.lit(1))
    return F.make_date(year, month, F.least(day, F.dayofmonth(F.last_day(first))))


def period_ends(periods: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Period end dates of non-calendar fiscal variants.

    A row with year ``0000`` ends its period on the same month and day every
    year (a day past the month's end, such as 29 February, clamps to the last
    day); other rows end on their own date only.  The fiscal year is the end
    year plus the signed shift ``reljr``.
    """
    rows = periods.where(F.col("bumon").isNotNull() & F.col("butag").isNotNull()
                         & F.col("poper").isNotNull())
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    each_year = F.when(F.col("bdatj") == "0000", years).otherwise(
        F.array(F.col("bdatj").cast("int")))
    expanded = rows.select("mandt", "periv", "poper", "reljr", "bumon", "butag",
                           F.explode(each_year).alias("end_year"))
    return expanded.select(
        "mandt", "periv",
        _clamped_date(F.col("end_year"), F.col("bumon").cast("int"),
                      F.col("butag").cast("int")).alias("period_end"),
        (F.col("end_year") + F.coalesce(F.col("reljr").cast("int"), F.lit(0))).alias("fiscal_year"),
        F.col("poper").cast("int").alias("fiscal_period")).where(F.col("period_end").isNotNull())


def fiscal_calendar(periods: DataFrame, start: dt.date | str, end: dt.date | str,
                    exclude: tuple[str, ...] = ("C2",)) -> DataFrame:
    """Map each day of ``start..end`` to fiscal year and period per variant.

    Calendar variants (``xkale = 'X'``) use the calendar year and month.
    Other variants: a day falls in the first period ending on or after it, so
    each period covers the days after the previous end through its own end.
    Ranges are exploded per period after clipping to the span, so the output
    is built without a range join.
    """
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    periods = periods.where(~F.col("periv").isin(list(exclude)))
    flags = periods.groupBy("mandt", "periv").agg(
        F.max(F.when(F.col("xkale") == "X", 1).otherwise(0)).alias("is_calendar"))
    calendar_variants = flags.where(F.col("is_calendar") == 1).select("mandt", "periv")
    span = F.sequence(F.lit(start_d), F.lit(end_d))
    calendar_days = calendar_variants.select(
        "mandt", "periv", F.explode(span).alias("date")).select(
        "mandt", "periv", "date", F.year("date").alias("fiscal_year"),
        F.month("date").alias("fiscal_period"))

    other = periods.join(flags.where(F.col("is_calendar") == 0).select("mandt", "periv"),
                         ["mandt", "periv"], "left_semi")
    ends = period_ends(other, start_d.year - 1, end_d.year + 1)
    w = Window.partitionBy("mandt", "periv").orderBy("period_end", "fiscal_period")
    ends = ends.withColumn("prev_end", F.lag("period_end").over(w))
    lo = F.greatest(F.coalesce(F.date_add("prev_end", 1), F.lit(start_d)), F.lit(start_d))
    hi = F.least(F.col("period_end"), F.lit(end_d))
    period_days = ends.select(
        "mandt", "periv", "fiscal_year", "fiscal_period",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("date"))
    days = calendar_days.unionByName(period_days)
    return days.select("mandt", "periv", "date",
                       F.col("fiscal_year").cast("int").alias("fiscal_year"),
                       F.col("fiscal_period").cast("int").alias("fiscal_period"),
                       (F.col("fiscal_year") * 1000 + F.col("fiscal_period")).cast("int")
                       .alias("fiscal_period_label"))


def date_parts(df: DataFrame, date: str, prefix: str) -> DataFrame:
    """Year, month and quarter of ``date`` as ``{prefix}_year`` etc."""
    return (df.withColumn(f"{prefix}_year", F.year(date))
              .withColumn(f"{prefix}_month", F.month(date))
              .withColumn(f"{prefix}_quarter", F.quarter(date)))


def holiday_dim(holidays: DataFrame, date: str = "date") -> DataFrame:
    """Enrich a holiday table (country, date, name) with calendar attributes."""
    return (holidays.withColumn("year", F.year(date))
            .withColumn("quarter", F.quarter(date))
            .withColumn("month", F.month(date))
            .withColumn("weekday", F.date_format(date, "EEEE"))
            .withColumn("day_of_week", F.dayofweek(date))
            .withColumn("iso_week", F.weekofyear(date))
            .withColumn("is_weekend", F.dayofweek(date).isin(1, 7)))


def sunday_week_number(d) -> F.Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    c = F.col(d) if isinstance(d, str) else d
    jan1 = F.trunc(c, "year")
    jan1_dow = F.dayofweek(jan1) - 1
    first_sunday = 1 + (7 - jan1_dow) % 7
    doy = F.dayofyear(c)
    return F.when(doy < first_sunday, F.lit(0)).otherwise(F.floor((doy - first_sunday) / 7) + 1).cast("int")


def calendar_dim(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day with year, semester, quarter, month and Sunday-week attributes.

    Labels are zero-padded (``2024-W07``), boundaries are the first and last
    day of each period, the day of the semester counts from the semester's
    first day, and weekend and leap-year flags are included.
    """
    days = day_spine(spark, start, end)
    d = F.col("date")
    semester = F.when(F.month(d) <= 6, 1).otherwise(2)
    sem_start = F.make_date(F.year(d), F.when(semester == 1, 1).otherwise(7), F.lit(1))
    week = sunday_week_number(d)
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    year = F.year(d)
    return days.select(
        "date", year.alias("year"), semester.alias("semester"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), week.alias("week"), F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("weekday_name"), F.date_format(d, "MMMM").alias("month_name"),
        F.concat(year.cast("string"), F.lit("-S"), semester.cast("string")).alias("semester_label"),
        F.concat(year.cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("quarter_label"),
        F.date_format(d, "yyyy-MM").alias("month_label"),
        F.concat(year.cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0")).alias("week_label"),
        F.trunc(d, "year").alias("year_start"), F.make_date(year, F.lit(12), F.lit(31)).alias("year_end"),
        sem_start.alias("semester_start"), F.date_sub(F.add_months(sem_start, 6), 1).alias("semester_end"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end"),
        F.trunc(d, "month").alias("month_start"), F.last_day(d).alias("month_end"),
        week_start.alias("week_start"), F.date_add(week_start, 6).alias("week_end"),
        (F.datediff(d, sem_start) + 1).alias("day_of_semester"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)).alias("is_leap_year"))


def attach_periods(df: DataFrame, date_col: str, fiscal_days: DataFrame, variant: str,
                   client_col: str | None = None) -> DataFrame:
    """Add fiscal year, period and label of ``date_col`` under fiscal variant ``variant``.

    ``fiscal_days`` is a daily fiscal calendar (see :func:`fiscal_calendar`);
    it is small (variants x days) and broadcast after a size check.
    """
    from strata.operators.joins import maybe_broadcast
    cal = fiscal_days.where(F.col("periv") == variant).select(
        F.col("mandt").alias("__mandt"), F.col("date").alias("__date"), "fiscal_year", "fiscal_period",
        "fiscal_period_label")
    cond = F.col(date_col) == F.col("__date")
    if client_col:
        cond = cond & (F.col(client_col) == F.col("__mandt"))
    else:
        cal = cal.dropDuplicates(["__date"])
    return df.join(maybe_broadcast(cal), cond, "left").drop("__mandt", "__date")
