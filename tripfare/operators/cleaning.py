"""Cleaning of raw trip records.

``clean_trips`` turns raw records into analysable trips:

1. keep records whose pickup and dropoff times and zones are present and
   whose fare and distance are present, not NaN and above zero;
2. derive ``duration_minutes``, ``pickup_hour`` and ``pickup_day_of_week``
   and truncate ``passenger_count`` to an integer;
3. drop the vendor and store-and-forward columns;
4. fill gaps in the code columns with their most frequent raw value and gaps
   in the amount columns with their raw mean.

Fill values are taken over **all** raw rows, rejected ones included, in one
aggregation pass (one partial aggregate per task, one tiny final merge). The
resulting handful of scalars is the only thing brought to the driver; the
filters are applied before the derived columns so Spark pushes them into the
Parquet scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.functions.columns import (
    day_of_week,
    duration_minutes,
    hour_of_day,
    is_present,
    nan_to_null,
    positive,
    truncate_to_int,
)
from tripfare.schema import (
    CLEANING_INPUT_COLUMNS,
    DISTANCE,
    DROPOFF,
    DROPOFF_ZONE,
    DROPPED_COLUMNS,
    FARE,
    MEAN_FILLED_COLUMNS,
    MODE_FILLED_COLUMNS,
    PICKUP,
    PICKUP_ZONE,
    RATE_CODE,
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail, naming them, when ``df`` lacks any of ``columns``."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


# --- row rules -------------------------------------------------------------

def valid_trip(df: DataFrame | None = None) -> Column:
    """The keep rule: times and zones present, fare and distance present and > 0."""
    return (
        F.col(PICKUP).isNotNull()
        & F.col(DROPOFF).isNotNull()
        & F.col(PICKUP_ZONE).isNotNull()
        & F.col(DROPOFF_ZONE).isNotNull()
        & F.col(FARE).isNotNull()
        & F.col(DISTANCE).isNotNull()
        & positive(FARE)
        & positive(DISTANCE)
    )


# Rejection reasons, in the order they are tested.
REJECTION_RULES = (
    "missing_pickup_time",
    "missing_dropoff_time",
    "missing_pickup_zone",
    "missing_dropoff_zone",
    "bad_fare",
    "bad_distance",
)


def rejection_reason() -> Column:
    """The first cleaning rule a raw record breaks, NULL when it passes them all."""
    return (
        F.when(F.col(PICKUP).isNull(), F.lit(REJECTION_RULES[0]))
        .when(F.col(DROPOFF).isNull(), F.lit(REJECTION_RULES[1]))
        .when(F.col(PICKUP_ZONE).isNull(), F.lit(REJECTION_RULES[2]))
        .when(F.col(DROPOFF_ZONE).isNull(), F.lit(REJECTION_RULES[3]))
        .when(F.col(FARE).isNull() | ~positive(FARE), F.lit(REJECTION_RULES[4]))
        .when(F.col(DISTANCE).isNull() | ~positive(DISTANCE), F.lit(REJECTION_RULES[5]))
    )


def with_time_features(df: DataFrame) -> DataFrame:
    """Add duration, pickup hour and weekday; truncate the passenger count to int."""
    return df.withColumns(
        {
            "duration_minutes": duration_minutes(PICKUP, DROPOFF),
            "pickup_hour": hour_of_day(PICKUP),
            "pickup_day_of_week": day_of_week(PICKUP),
            "passenger_count": truncate_to_int("passenger_count"),
        }
    )


def keep_valid(df: DataFrame) -> DataFrame:
    """Raw records that pass the keep rule."""
    return df.where(valid_trip())


# --- fill values -----------------------------------------------------------

def mean_filled_columns(df: DataFrame) -> list[str]:
    """Amount columns present in ``df`` that cleaning fills with the mean."""
    return [c for c in MEAN_FILLED_COLUMNS if c in df.columns]


def _fill_aggregates(raw: DataFrame, columns: Iterable[str] | None = None) -> list[Column]:
    wanted = None if columns is None else set(columns)
    aggs = []
    for c in MODE_FILLED_COLUMNS:
        if wanted is not None and c not in wanted:
            continue
        v = nan_to_null(c) if _is_floating(_dtype(raw, c)) else F.col(c)
        # deterministic=True: the smallest value wins a tie
        aggs.append(F.mode(v, True).alias(c))
    for c in mean_filled_columns(raw):
        if wanted is not None and c not in wanted:
            continue
        v = nan_to_null(c) if _is_floating(_dtype(raw, c)) else F.col(c)
        aggs.append(F.avg(v).alias(c))
    return aggs


def compute_fill_values(raw: DataFrame, columns: Iterable[str] | None = None) -> dict[str, object]:
    """Modes of the code columns and means of the amount columns over all raw rows.

    NULL and NaN are ignored; ties go to the smallest value. A column with no
    values maps to None. ``columns`` limits the work to those filled columns
    (all by default). One scan, returning one row of scalars; no scan at all
    when none of ``columns`` is filled.
    """
    require_columns(raw, MODE_FILLED_COLUMNS, "trips")
    aggs = _fill_aggregates(raw, columns)
    if not aggs:
        return {}
    row = raw.agg(*aggs).first()
    return row.asDict() if row is not None else {}


def fill_values_frame(raw: DataFrame) -> DataFrame:
    """Fill values as a table: column_name, method ('mode' or 'mean'), fill_value."""
    require_columns(raw, MODE_FILLED_COLUMNS, "trips")
    stats = raw.agg(*_fill_aggregates(raw))
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit("mode").alias("method"),
            F.col(c).cast("double").alias("fill_value"),
        )
        for c in MODE_FILLED_COLUMNS
    ] + [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit("mean").alias("method"),
            F.col(c).cast("double").alias("fill_value"),
        )
        for c in mean_filled_columns(raw)
    ]
    return stats.select(F.inline(F.array(*entries)))


def _fill_literal(name: str, value: object, dtype: T.DataType) -> Column | None:
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(dtype, T.IntegerType) and isinstance(value, float):
        # a double mode filling an int column is truncated toward zero
        if not math.isfinite(value) or abs(value) >= 2**31:
            return None
        value = math.trunc(value)
    return F.lit(value).cast(dtype)


def apply_fill_values(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULL and NaN with the fill value of each column; keep values present.

    Columns whose fill value is None are left as they are.
    """
    replacements = {}
    for name, value in fills.items():
        if name not in df.columns:
            continue
        dtype = _dtype(df, name)
        lit = _fill_literal(name, value, dtype)
        if lit is None:
            continue
        replacements[name] = F.when(is_present(name, dtype), F.col(name)).otherwise(lit)
    return df.withColumns(replacements) if replacements else df


def clean_trips(
    raw: DataFrame,
    fills: Mapping[str, object] | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Cleaned trips: valid rows, derived time columns, gaps filled.

    ``fills`` defaults to :func:`compute_fill_values` over ``raw``; pass the
    values explicitly to clean a subset with the statistics of a larger set.
    ``columns`` names the cleaned columns a caller will read: the result
    holds only those, and fill values are computed only for the filled
    columns among them, so a report that reads no filled column skips the
    statistics scan entirely. Repeated rows stay repeated.
    """
    require_columns(raw, CLEANING_INPUT_COLUMNS, "trips")
    kept = [c for c in raw.columns if c not in DROPPED_COLUMNS]
    df = with_time_features(keep_valid(raw)).select(
        *kept, "duration_minutes", "pickup_hour", "pickup_day_of_week"
    )
    if columns is not None:
        df = df.select(*columns)
    if fills is None:
        filled = [c for c in df.columns if c in MODE_FILLED_COLUMNS or c in MEAN_FILLED_COLUMNS]
        fills = compute_fill_values(raw, filled) if filled else {}
    return apply_fill_values(df, fills)


def quarantine_rejected(raw: DataFrame) -> DataFrame:
    """Every raw record cleaning rejects, with the first rule it breaks."""
    require_columns(raw, CLEANING_INPUT_COLUMNS, "trips")
    return (
        raw.select("trip_id", rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


STAGES = ("raw", "positive", "cleaned", "negative_duration", "segment")


def clean_stage_counts(raw: DataFrame, segment_rate_code: float = 1.0) -> DataFrame:
    """Row counts from raw records to the standard-rate segment, in one scan.

    The segment uses the filled rate code. The mode needed for that is
    computed in the same aggregate, so the whole report is a single pass.
    """
    require_columns(raw, CLEANING_INPUT_COLUMNS, "trips")
    valid = valid_trip()
    rate = F.col(RATE_CODE)
    rate_present = is_present(RATE_CODE, _dtype(raw, RATE_CODE))
    stats = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(positive(FARE) & positive(DISTANCE)).alias("positive"),
        F.count_if(valid).alias("cleaned"),
        F.count_if(valid & (duration_minutes() < 0)).alias("negative_duration"),
        F.count_if(valid & rate_present & (rate == F.lit(segment_rate_code))).alias("seg_known"),
        F.count_if(valid & ~rate_present).alias("seg_missing"),
        F.mode(nan_to_null(RATE_CODE), True).alias("rate_mode"),
    )
    segment = F.col("seg_known") + F.when(
        F.col("rate_mode") == F.lit(segment_rate_code), F.col("seg_missing")
    ).otherwise(F.lit(0))
    stats = stats.withColumn("segment", segment)
    entries = [
        F.struct(
            F.lit(i + 1).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.col(name).cast("bigint").alias("row_count"),
        )
        for i, name in enumerate(STAGES)
    ]
    return stats.select(F.inline(F.array(*entries)))
