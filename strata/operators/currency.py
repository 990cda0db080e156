"""Exchange rates: validity ranges, daily rates, period rates and conversion.

Rate tables are small reference data (pairs x record dates).  Facts are
converted with an equi join on (client, from, to, day) against the daily
expansion, broadcast when its size is proven small, so the fact side is never
shuffled for a conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import inverted_date
from strata.operators.cdc import latest_per_key, validity_ranges
from strata.operators.joins import maybe_broadcast

PAIR = ["mandt", "kurst", "fcurr", "tcurr"]


def rate_validity(fx: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each rate record with the range it is valid for.

    ``valid_from`` decodes the inverted date ``gdatu``.  Of two records of one
    pair and type starting on the same day the larger ``ukurs`` is kept.  A
    record is valid until the day before the next record of its pair, the
    last one until ``as_of``.
    """
    dated = fx.select(*PAIR, inverted_date("gdatu").alias("valid_from"), "ukurs", "ffact", "tfact")
    dated = dated.where(F.col("valid_from").isNotNull())
    best = latest_per_key(dated, PAIR + ["valid_from"], [F.col("ukurs")])
    ranged = validity_ranges(best, PAIR, "valid_from", as_of)
    return ranged.select(*PAIR, "valid_from", "valid_to", "ukurs", "ffact", "tfact")


def per_unit_rate(ukurs: str = "ukurs", ffact: str = "ffact", tfact: str = "tfact") -> Column:
    """Rate for one unit: a negative quote is indirect (1/|rate|); times tfact/ffact."""
    u = F.col(ukurs).cast("double")
    direct = F.when(u > 0, u).when(u < 0, F.try_divide(F.lit(1.0), F.abs(u)))
    return direct * F.try_divide(F.col(tfact).cast("double"), F.col(ffact).cast("double"))


def daily_rates(validity: DataFrame, identity_from: dt.date | str,
                identity_to: dt.date | str) -> DataFrame:
    """One effective rate per (client, type, from, to, day).

    Every day of each validity range gets the record's per-unit rate; a zero
    rate gives no row.  Identity pairs (rate 1) are added for each currency
    quoted under a client and type, for every day from ``identity_from`` to
    ``identity_to``.
    """
    rate = per_unit_rate()
    days = F.when(F.col("valid_from") <= F.col("valid_to"),
                  F.sequence(F.col("valid_from"), F.col("valid_to")))
    quoted = (validity.select(*PAIR, F.explode(days).alias("date"), rate.alias("rate"))
              .where(F.col("rate").isNotNull() & (F.col("rate") != 0)))
    currencies = (validity.select("mandt", "kurst", F.explode(F.array("fcurr", "tcurr")).alias("cur"))
                  .distinct())
    span = F.sequence(F.lit(identity_from).cast("date"), F.lit(identity_to).cast("date"))
    identity = currencies.select("mandt", "kurst", F.col("cur").alias("fcurr"),
                                 F.col("cur").alias("tcurr"), F.explode(span).alias("date"),
                                 F.lit(1.0).alias("rate"))
    return quoted.unionByName(identity)


def period_rates(daily: DataFrame, start: dt.date | str, end: dt.date | str,
                 kurst: str = "M") -> DataFrame:
    """Closing (last day with a rate), maximum and mean rate per calendar month."""
    rows = daily.where((F.col("kurst") == kurst) & (F.col("fcurr") != F.col("tcurr"))
                       & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (rows.groupBy("mandt", "fcurr", "tcurr", F.year("date").alias("year"),
                         F.month("date").alias("month"))
            .agg(F.max_by("rate", "date").alias("closing_rate"),
                 F.max("rate").alias("max_rate"),
                 F.avg("rate").alias("avg_rate")))


def convert(facts: DataFrame, daily: DataFrame, amount: str, currency: str, date: str,
            targets: list[str], mandt: str | Column = "mandt", kurst: str = "M",
            out: str = "converted", target_col: str = "target_currency",
            missing_col: str | None = "conversion_missing") -> DataFrame:
    """One row per fact and target currency with the amount converted.

    The same currency passes at rate 1; a missing rate gives a NULL amount
    and sets ``missing_col``.  ``mandt`` is a column name or a literal column
    for sources without a client.  The rate side is restricted to the
    targets and broadcast when it is small.
    """
    m = F.col(mandt) if isinstance(mandt, str) else mandt
    fanned = (facts.withColumn("__mandt", m)
              .withColumn(target_col, F.explode(F.array(*[F.lit(t) for t in targets]))))
    rates = (daily.where((F.col("kurst") == kurst) & F.col("tcurr").isin(targets)
                         & (F.col("fcurr") != F.col("tcurr")))
             .select(F.col("mandt").alias("__rm"), F.col("fcurr").alias("__rf"),
                     F.col("tcurr").alias("__rt"), F.col("date").alias("__rd"),
                     F.col("rate").alias("__rate")))
    rates = maybe_broadcast(rates)
    cond = ((F.col("__mandt") == F.col("__rm")) & (F.col(currency) == F.col("__rf"))
            & (F.col(target_col) == F.col("__rt")) & (F.col(date) == F.col("__rd")))
    joined = fanned.join(rates, cond, "left")
    rate = F.when(F.col(currency) == F.col(target_col), F.lit(1.0)).otherwise(F.col("__rate"))
    result = joined.withColumn(out, F.col(amount).cast("double") * rate)
    if missing_col:
        result = result.withColumn(missing_col, rate.isNull())
    return result.drop("__mandt", "__rm", "__rf", "__rt", "__rd", "__rate")


def rates_by_currency(daily: DataFrame, targets: list[str], client: str, kurst: str = "M") -> DataFrame:
    """One row per currency ``fcurr`` and ``date``, with ``rates``: the rate into each target by its code.

    A report that needs every target joins this once and sums all targets in
    one pass, instead of multiplying its rows by the targets.
    """
    quoted = daily.where((F.col("mandt") == client) & (F.col("kurst") == kurst) & F.col("tcurr").isin(targets))
    return quoted.groupBy("fcurr", "date").agg(F.map_from_entries(F.collect_set(F.struct("tcurr", "rate"))).alias("rates"))


def rate_into(target: str, currency: str | Column, rates: str | Column = "rates") -> Column:
    """The rate from ``currency`` into ``target``: 1 for the same currency, NULL without a quote."""
    c = F.col(currency) if isinstance(currency, str) else currency
    r = F.col(rates) if isinstance(rates, str) else rates
    return F.when(c == target, F.lit(1.0)).otherwise(F.try_element_at(r, F.lit(target)))


def dated_rates(rates: DataFrame, as_of: dt.date | str, years: int = 20,
                corporate: str = "USD") -> DataFrame:
    """Daily rates from dated conversion-rate records (iso_code, start_date, next_start_date, rate).

    Each record covers its start day through the day before the next start
    (every day, the last included).  Open-ended sentinel dates are clamped to
    ``years`` before and after ``as_of``.  Output rows give the rate from the
    corporate currency to each currency and back, per day.
    """
    a = dt.date.fromisoformat(str(as_of))
    lo, hi = dt.date(a.year - years, a.month, 1), dt.date(a.year + years, a.month, 1)
    start = F.greatest(F.col("start_date"), F.lit(lo))
    end = F.least(F.coalesce(F.date_sub("next_start_date", 1), F.lit(hi)), F.lit(hi))
    days = rates.select("iso_code", "conversion_rate",
                        F.explode(F.when(start <= end, F.sequence(start, end))).alias("date"))
    forward = days.select(F.lit(corporate).alias("fcurr"), F.col("iso_code").alias("tcurr"), "date",
                          F.col("conversion_rate").cast("double").alias("rate"))
    back = days.select(F.col("iso_code").alias("fcurr"), F.lit(corporate).alias("tcurr"), "date",
                       F.try_divide(F.lit(1.0), F.col("conversion_rate").cast("double")).alias("rate"))
    return forward.unionByName(back).where(F.col("fcurr") != F.col("tcurr"))


def currency_factors(factors: DataFrame, as_of: dt.date | str,
                     decimals: dict[str, int] | None = None) -> DataFrame:
    """Validity ranges and a decimal-adjusted conversion factor per currency pair.

    ``factors`` has (mandt, kurst, fcurr, tcurr, gdatu, ffact, tfact).  A
    factor is valid until the day before the pair's next record; the
    adjusted factor is ``tfact / ffact * 10^(decimals(fcurr) - decimals(tcurr))``
    with real powers of ten.
    """
    from strata.functions.columns import CURRENCY_DECIMALS
    table = CURRENCY_DECIMALS if decimals is None else decimals

    def dec(c):
        expr = F.lit(2)
        for code, d in sorted(table.items()):
            expr = F.when(F.col(c) == code, F.lit(d)).otherwise(expr)
        return expr

    dated = factors.select(*PAIR, inverted_date("gdatu").alias("valid_from"), "ffact", "tfact")
    ranged = validity_ranges(dated.where(F.col("valid_from").isNotNull()), PAIR, "valid_from", as_of)
    adjusted = (F.try_divide(F.col("tfact").cast("double"), F.col("ffact").cast("double"))
                * F.pow(F.lit(10.0), (dec("fcurr") - dec("tcurr")).cast("double")))
    return ranged.withColumn("adjusted_factor", adjusted)
