"""Column-level building blocks: signs, decimals, dates and safe arithmetic.

All of these return :class:`Column` expressions built from Spark built-ins, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currencies whose amounts are stored with two decimals although the currency
# has another number of decimals (currency code -> real decimals).  Every
# other currency has two.
CURRENCY_DECIMALS = {"JPY": 0, "KWD": 3}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed(amount: str | Column, shkzg: str | Column = "shkzg") -> Column:
    """Debit/credit sign: amounts are positive, ``H`` (credit) is negated."""
    a = col(amount)
    return F.when(col(shkzg) == "H", -a).otherwise(a)


def shift_decimals(amount: str | Column, currency: str | Column,
                   decimals: dict[str, int] | None = None,
                   precision: int = 20, scale: int = 3) -> Column:
    """Correct an amount stored with two decimals: ``amount * 10^(2 - decimals)``.

    Currencies missing from ``decimals`` are unchanged.  Exact decimal
    arithmetic; the result is ``DECIMAL(precision, scale)``.
    """
    table = CURRENCY_DECIMALS if decimals is None else decimals
    a = col(amount)
    cur = col(currency)
    target = f"decimal({precision},{scale})"
    expr = a.cast(target)
    for code, dec in sorted(table.items(), reverse=True):
        factor = Decimal(10) ** (2 - dec)
        expr = F.when(cur == code, (a * F.lit(factor)).cast(target)).otherwise(expr)
    return expr


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Division giving NULL for a zero or NULL denominator (never raises)."""
    return F.try_divide(col(numerator), col(denominator))


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def sunday_week_start(d: str | Column) -> Column:
    """The Sunday on or before date ``d``."""
    return F.date_sub(col(d), F.dayofweek(col(d)) - 1)


def monday_week_start(d: str | Column) -> Column:
    """The Monday on or before date ``d`` (ISO week start)."""
    return F.date_sub(col(d), (F.dayofweek(col(d)) + 5) % 7)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def parse_yyyymmdd(s: str | Column) -> Column:
    """A ``yyyymmdd`` string as a date; NULL when it is not a valid date."""
    text = col(s)
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def utc_date_of_micros(micros: str | Column, shift_hours: int = 0) -> Column:
    """Calendar date of a microsecond epoch stamp, optionally shifted.

    Pure integer arithmetic, so the result does not depend on the session
    time zone.
    """
    shifted = col(micros) + F.lit(shift_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000_000)).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return utc_date_of_micros(F.unix_micros(col(ts)))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col(later), col(earlier))


def inverted_date(gdatu: str | Column) -> Column:
    """ERP rate dates are stored as ``99999999 - yyyymmdd``; decode to a date."""
    number = F.lit(99999999) - col(gdatu).cast("int")
    return F.try_to_date(F.lpad(number.cast("string"), 8, "0"), "yyyyMMdd")


def on_time(actual: str | Column, target: str | Column, as_of) -> Column:
    """Three-valued on-time flag: TRUE when done by the target date, NULL while
    the target is still ahead and nothing happened yet, otherwise FALSE."""
    a, t = col(actual), col(target)
    asof = F.lit(as_of).cast("date")
    return (F.when(a.isNotNull(), a <= t)
            .when(t >= asof, F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))


def all_true(flag: str | Column) -> Column:
    """Aggregate of a three-valued flag: FALSE if any is, else NULL if any is, else TRUE."""
    f = col(flag)
    return F.when(F.count_if(~f) > 0, F.lit(False)).when(F.count_if(f.isNull()) == 0, F.lit(True))


def strip_quotes(c: str | Column) -> Column:
    """Trim blanks and one layer of surrounding double quotes from landed text."""
    return F.btrim(F.trim(col(c)), F.lit('"'))


def offset_timestamp(c: str | Column) -> Column:
    """Parse ISO stamps with a zone offset (``2024-01-01T10:00:00+02:00``) to UTC."""
    text = strip_quotes(c)
    return F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXX")),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))
