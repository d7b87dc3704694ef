"""Column expressions shared by every feature.

The feature definitions lean on a handful of rules that Spark's obvious
functions get subtly wrong (whole-day differences, half-to-even rounding,
null-safe comparisons, "latest non-null value" per column).  They are
collected here so each rule is written once and stays JVM-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def as_of_literal(as_of) -> Column:
    """A UTC instant literal for the run's as-of time."""
    return F.lit(to_utc_datetime(as_of)).cast("timestamp")


def to_utc_datetime(as_of) -> _dt.datetime:
    """Normalise a str / date / datetime as-of value to an aware UTC datetime."""
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    elif isinstance(as_of, _dt.datetime):
        value = as_of
    elif isinstance(as_of, _dt.date):
        value = _dt.datetime(as_of.year, as_of.month, as_of.day)
    else:
        raise TypeError(f"unsupported as_of value: {as_of!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def today_date(as_of) -> _dt.date:
    """The UTC calendar date of the as-of instant."""
    return to_utc_datetime(as_of).date()


def date_at_utc_midnight(d: Column) -> Column:
    """A date as the instant 00:00 UTC of that day, independent of session zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def floor_div(a: Column, n: int) -> Column:
    """Integer division rounding towards minus infinity (``div`` truncates)."""
    return ((a - F.pmod(a, F.lit(n))) / F.lit(n)).cast("long")


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (timestamps), rounded down.

    23:00 to 01:00 next day is 0 and -2 hours is -1, unlike ``datediff``.
    """
    return floor_div(F.unix_micros(later) - F.unix_micros(earlier), DAY_MICROS)


def days_between_dates(later: Column, earlier: Column) -> Column:
    """Whole days between two dates (exact, no time component)."""
    return (F.unix_date(later) - F.unix_date(earlier)).cast("long")


def round_half_even(x: Column, digits: int) -> Column:
    """Scale, round half to even on the binary value, unscale.

    1.015 is stored just below 1.015, so this gives 1.01 where SQL ``round``
    and ``bround`` (which round the decimal text) give 1.02.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(a, b)


def clip_at_zero(x: Column) -> Column:
    """Negative values to 0; null stays null (``greatest(null, 0)`` is 0)."""
    return F.when(x < 0, F.lit(0)).otherwise(x)


def is_non_performing(npa_classification: Column) -> Column:
    """True unless the class is exactly 'standard'; a null class is non-performing."""
    return ~npa_classification.eqNullSafe(F.lit("standard"))


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, 0 when it is false or unknown."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def latest_non_null(value: Column, *order: Column) -> Column:
    """Aggregate: value of the row with the greatest ``order`` among rows where value is set.

    Each column of an entity's history takes its own latest known value, so
    values may come from different rows.
    """
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))


def lower_equals(text: Column, word: str) -> Column:
    """Case-insensitive equality without trimming blanks; null is false."""
    return F.coalesce(F.lower(text) == F.lit(word), F.lit(False))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


# DuckDB forms of the rules above, for equivalent SQL.
def days_sql(later: str, earlier: str) -> str:
    """Whole days rounded down between two TIMESTAMPTZ expressions."""
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS BIGINT)"


def utc_midnight_sql(date_expr: str) -> str:
    return f"timezone('UTC', CAST({date_expr} AS TIMESTAMP))"


def round_even_sql(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


AS_OF_SQL_LITERAL = "TIMESTAMPTZ '2025-09-01 00:00:00+00'"
TODAY_SQL_LITERAL = "DATE '2025-09-01'"
