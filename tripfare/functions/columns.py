"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and push down where Spark can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.schema import DROPOFF, PICKUP


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Minutes between two wall-clock timestamps, each first cut to whole seconds.

    Zone-less timestamps subtract as wall clock, so no daylight-saving shift
    applies. Negative and zero durations are kept; NULL if either is NULL.
    """
    return (F.unix_timestamp(col(end)) - F.unix_timestamp(col(start))) / F.lit(60.0)


def hour_of_day(ts: str | Column = PICKUP) -> Column:
    """Hour 0 to 23 of a timestamp."""
    return F.hour(col(ts))


def day_of_week(ts: str | Column = PICKUP) -> Column:
    """Weekday of a timestamp, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(col(ts))


def truncate_to_int(c: str | Column) -> Column:
    """Truncate toward zero to int; NULL, NaN and out-of-range values give NULL."""
    return col(c).try_cast(T.IntegerType())


def is_present(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """True when a value is neither NULL nor NaN."""
    c = col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def positive(c: str | Column) -> Column:
    """Strictly positive and not NaN (Spark orders NaN above every number)."""
    c = col(c)
    return (c > 0) & ~F.isnan(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL, never an error under ANSI mode."""
    return F.try_divide(num, den)
