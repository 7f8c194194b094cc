"""Column expressions shared by the jobs. All are Spark built-ins, so they stay inside codegen."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start-time layouts that run reports use; anything else parses to NULL.
START_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'", "dd/MM/yyyy HH:mm")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """The value as DOUBLE, with NaN and +-infinity turned into NULL."""
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def nan_to_null(c: str | Column) -> Column:
    """DOUBLE value with NaN turned into NULL; infinities are kept."""
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x), x)


def trimmed(c: str | Column) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(col_of(c), r"^[\p{javaWhitespace}\p{Z}]+|[\p{javaWhitespace}\p{Z}]+$", "")


def model_key(c: str | Column = "model_name") -> Column:
    """Grouping key for model names: outer white space removed, lower case; NULL stays NULL."""
    return F.lower(trimmed(c))


def metric_key(c: str | Column = "metric_name") -> Column:
    """Normalized metric name: outer white space removed, lower case."""
    return F.lower(trimmed(c))


def parse_start_time(c: str | Column = "timestamp") -> Column:
    """Parse a run's text start time into TIMESTAMP_NTZ.

    The three accepted layouts are tried in turn. Parsing is strict: white space around the text,
    an impossible date or any other layout gives NULL. A trailing ``Z`` is read as a literal, so no
    zone shift is applied. The validity test uses ``try_to_timestamp`` and the value itself comes
    from ``to_timestamp_ntz`` so that the wall-clock value never depends on the session zone.
    """
    text = col_of(c)
    parsed = [
        F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))
        for fmt in START_TIME_FORMATS
    ]
    return F.coalesce(*parsed)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's ROUND is HALF_UP)."""
    return F.round(col_of(c), places)


def yes_no(cond: Column) -> Column:
    """'YES' when the condition holds, 'no' when it is false or NULL."""
    return F.when(cond, F.lit("YES")).otherwise(F.lit("no"))


def flag01(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def any_true(conds: list[Column]) -> Column:
    """OR of the conditions with NULL read as false."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def names_where(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the order given (pass them sorted)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs])
    return F.filter(arr, lambda x: x.isNotNull())


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as DATE."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def epoch_ntz() -> Column:
    return F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def ntz_micros(c: str | Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ wall-clock value since 1970-01-01 00:00, free of any zone."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), col_of(c))


def micros_to_ntz(c: str | Column) -> Column:
    """Inverse of ``ntz_micros``."""
    return F.timestamp_add("MICROSECOND", col_of(c), epoch_ntz())


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as DOUBLE for TIMESTAMP_NTZ values, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3.6e9)
