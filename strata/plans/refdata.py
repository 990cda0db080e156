"""Reference data reports: exchange rates and fiscal calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import calendar, currency
from strata.plans.settings import AS_OF, SPAN_END, SPAN_START
from strata.sources.tables import read_table


def fx_rate_validity(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each exchange-rate record with its validity range (until the next record)."""
    return currency.rate_validity(read_table(spark, data_dir, "fx_rates"), as_of)


def daily_fx_rates(spark: SparkSession, data_dir: str, as_of=AS_OF,
                   identity_from=SPAN_START, identity_to=SPAN_END) -> DataFrame:
    """Effective per-unit rate per day, pair and rate type, with identity pairs."""
    validity = fx_rate_validity(spark, data_dir, as_of)
    return currency.daily_rates(validity, identity_from, identity_to)


def period_fx_rates(spark: SparkSession, data_dir: str, start=SPAN_START,
                    end=SPAN_END) -> DataFrame:
    """Closing, maximum and average monthly rate for rate type M."""
    rates = daily_fx_rates(spark, data_dir)
    out = currency.period_rates(rates, start, end, kurst="M")
    return out.select("mandt", "fcurr", "tcurr", F.col("year").cast("int"),
                      F.col("month").cast("int"), "closing_rate", "max_rate", "avg_rate")


def fiscal_calendar(spark: SparkSession, data_dir: str, start=SPAN_START,
                    end=SPAN_END) -> DataFrame:
    """Fiscal year and period of every day per fiscal year variant."""
    return calendar.fiscal_calendar(read_table(spark, data_dir, "fiscal_periods"), start, end)


FX_RATE_VALIDITY_SQL = """
WITH dated AS (
  SELECT mandt, kurst, fcurr, tcurr,
         strptime(lpad(CAST(99999999 - CAST(gdatu AS INTEGER) AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS valid_from,
         ukurs, ffact, tfact
  FROM fx_rates),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mandt, kurst, fcurr, tcurr, valid_from
                                 ORDER BY ukurs DESC, ffact DESC, tfact DESC) AS rn
    FROM dated) WHERE rn = 1)
SELECT mandt, kurst, fcurr, tcurr, valid_from,
       coalesce(CAST(lead(valid_from) OVER (PARTITION BY mandt, kurst, fcurr, tcurr ORDER BY valid_from)
                     - INTERVAL 1 DAY AS DATE), DATE '2024-12-31') AS valid_to,
       ukurs, ffact, tfact
FROM best
"""

DAILY_FX_RATES_SQL = f"""
WITH v AS ({FX_RATE_VALIDITY_SQL}),
quoted AS (
  SELECT mandt, kurst, fcurr, tcurr, CAST(d.generate_series AS DATE) AS date,
         CASE WHEN ukurs > 0 THEN CAST(ukurs AS DOUBLE) WHEN ukurs < 0 THEN 1.0 / abs(CAST(ukurs AS DOUBLE)) END
           * (CAST(tfact AS DOUBLE) / CAST(ffact AS DOUBLE)) AS rate
  FROM v, generate_series(valid_from, valid_to, INTERVAL 1 DAY) AS d
  WHERE valid_from <= valid_to),
cur AS (SELECT DISTINCT mandt, kurst, fcurr AS c FROM v UNION SELECT DISTINCT mandt, kurst, tcurr FROM v)
SELECT * FROM quoted WHERE rate IS NOT NULL AND rate <> 0
UNION ALL
SELECT mandt, kurst, c, c, CAST(d.generate_series AS DATE), 1.0
FROM cur, generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS d
"""

PERIOD_FX_RATES_SQL = f"""
WITH d AS ({DAILY_FX_RATES_SQL})
SELECT mandt, fcurr, tcurr, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       arg_max(rate, date) AS closing_rate, max(rate) AS max_rate, avg(rate) AS avg_rate
FROM d
WHERE kurst = 'M' AND fcurr <> tcurr AND date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY ALL
"""

FISCAL_CALENDAR_SQL = """
WITH p AS (SELECT * FROM fiscal_periods WHERE periv <> 'C2'),
flags AS (SELECT mandt, periv, max(CASE WHEN xkale = 'X' THEN 1 ELSE 0 END) AS is_cal FROM p GROUP BY ALL),
days AS (SELECT CAST(generate_series AS DATE) AS date
         FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)),
yrs AS (SELECT generate_series AS y FROM generate_series(2022, 2025)),
rows_ AS (
  SELECT p.* FROM p JOIN flags USING (mandt, periv)
  WHERE is_cal = 0 AND bumon IS NOT NULL AND butag IS NOT NULL AND poper IS NOT NULL),
ends AS (
  SELECT mandt, periv, CAST(poper AS INTEGER) AS fiscal_period,
         CASE WHEN bdatj = '0000' THEN y ELSE CAST(bdatj AS INTEGER) END AS ey, CAST(bumon AS INTEGER) AS m,
         CAST(butag AS INTEGER) AS d, coalesce(CAST(reljr AS INTEGER), 0) AS shift
  FROM rows_ LEFT JOIN yrs ON bdatj = '0000'),
ends2 AS (
  SELECT mandt, periv, fiscal_period, ey + shift AS fiscal_year,
         make_date(ey, m, least(d, day(last_day(make_date(ey, m, 1))))) AS period_end
  FROM ends),
mapped AS (
  SELECT mandt, periv, date, fiscal_year, fiscal_period FROM (
    SELECT e.*, days.date, row_number() OVER (PARTITION BY mandt, periv, days.date
                                              ORDER BY period_end, fiscal_period) AS rn
    FROM days JOIN ends2 e ON e.period_end >= days.date) WHERE rn = 1)
SELECT mandt, periv, date, CAST(fiscal_year AS INTEGER) AS fiscal_year, CAST(fiscal_period AS INTEGER) AS fiscal_period,
       CAST(fiscal_year * 1000 + fiscal_period AS INTEGER) AS fiscal_period_label
FROM mapped
UNION ALL
SELECT mandt, periv, date, CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER),
       CAST(year(date) * 1000 + month(date) AS INTEGER)
FROM flags, days WHERE is_cal = 1
"""
