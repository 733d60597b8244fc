"""Data-quality checks over raw trip records.

Each check is one scan. Per-column profiles are a single wide aggregate,
unpivoted afterwards; duplicate detection is a grouped count whose partial
aggregation collapses the copies of a hot key inside each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.functions.columns import nan_to_null, positive
from tripfare.schema import DISTANCE, DROPOFF_ZONE, PICKUP, PICKUP_ZONE

# Data set time span: pickups from the start (inclusive) to the end (exclusive).
SPAN_START = "2022-01-01 00:00:00"
SPAN_END = "2022-04-01 00:00:00"

# Parts that make up a trip's total amount.
TOTAL_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
AMOUNT_TOLERANCE = 0.01
MINUTES_PER_DAY = 1440.0
MAX_PLAUSIBLE_MPH = 100.0


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def data_quality_report(raw: DataFrame) -> DataFrame:
    """Per column: NULL, NaN, negative and zero counts, and the row count.

    NaN counts only for floating columns; negative and zero only for numeric
    ones (NaN is neither). One aggregate over all columns, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    entries = []
    for i, field in enumerate(raw.schema.fields):
        c = F.col(f"`{field.name}`")
        numeric = _is_numeric(field.dataType)
        floating = _is_floating(field.dataType)
        real = (c.isNotNull() & ~F.isnan(c)) if floating else c.isNotNull()
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(F.isnan(c)) if floating else F.lit(0)).alias(f"nan{i}"),
            (F.count_if(real & (c < 0)) if numeric else F.lit(0)).alias(f"neg{i}"),
            (F.count_if(real & (c == 0)) if numeric else F.lit(0)).alias(f"z{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("__rows").cast("bigint").alias("row_count"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                F.col(f"nan{i}").cast("bigint").alias("nan_count"),
                F.col(f"neg{i}").cast("bigint").alias("negative_count"),
                F.col(f"z{i}").cast("bigint").alias("zero_count"),
            )
        )
    return raw.agg(*aggs).select(F.inline(F.array(*entries)))


def _fixed_width(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType))


def dedupe_trips(raw: DataFrame, key: str = "trip_id") -> DataFrame:
    """One record per key; copies of a re-delivered record are identical.

    ``dropDuplicates`` keeps the first value of every other column, and a
    string column forces that into a sort-based aggregate. Because copies are
    identical, the variable-width columns can join the grouping key instead,
    which leaves only fixed-width buffers: a hash aggregate with map-side
    partial aggregation, so even a key with a huge number of copies sends one
    row per task to the shuffle. Values are kept bit for bit (no float
    normalisation, unlike a whole-row ``distinct``).
    """
    variable = [f.name for f in raw.schema.fields if f.name != key and not _fixed_width(f.dataType)]
    rest = [c for c in raw.columns if c != key and c not in variable]
    return (
        raw.groupBy(key, *variable)
        .agg(*[F.first(c).alias(c) for c in rest])
        .select(*raw.columns)
    )


def duplicate_report(raw: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keys held by two or more records, with the number of copies."""
    return (
        raw.groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def out_of_span_trips(raw: DataFrame, span_start: str = SPAN_START, span_end: str = SPAN_END) -> DataFrame:
    """Records whose pickup is before ``span_start`` or at/after ``span_end`` (wall clock)."""
    start = F.lit(span_start).cast("timestamp_ntz")
    end = F.lit(span_end).cast("timestamp_ntz")
    pickup = F.col(PICKUP)
    side = F.when(pickup < start, F.lit("before")).when(pickup >= end, F.lit("after"))
    return (
        raw.where((pickup < start) | (pickup >= end))
        .select("trip_id", PICKUP, side.alias("side"))
    )


def duration_anomalies(cleaned: DataFrame, max_minutes: float = MINUTES_PER_DAY) -> DataFrame:
    """Cleaned trips lasting less than zero, exactly zero, or over a day."""
    d = F.col("duration_minutes")
    kind = (
        F.when(d < 0, F.lit("negative"))
        .when(d == 0, F.lit("zero"))
        .when(d > F.lit(max_minutes), F.lit("over_day"))
    )
    return (
        cleaned.where((d < 0) | (d == 0) | (d > F.lit(max_minutes)))
        .select("trip_id", "duration_minutes", kind.alias("kind"))
    )


def speed_outliers(cleaned: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Cleaned trips with a positive duration and an average speed above ``max_mph``."""
    mph = F.col(DISTANCE) / (F.col("duration_minutes") / F.lit(60.0))
    return (
        cleaned.where(positive("duration_minutes"))
        .select("trip_id", DISTANCE, "duration_minutes", mph.alias("mph"))
        .where(F.col("mph") > F.lit(max_mph))
    )


def amount_consistency_check(raw: DataFrame, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Records whose total differs by more than ``tolerance`` from the sum of its parts.

    Missing (NULL or NaN) parts count as 0; records without a total are skipped.
    """
    parts = [F.coalesce(nan_to_null(p), F.lit(0.0)) for p in TOTAL_PARTS if p in raw.columns]
    expected = parts[0]
    for p in parts[1:]:
        expected = expected + p
    total = F.col("total_amount")
    return (
        raw.where(total.isNotNull() & ~F.isnan(total))
        .select("trip_id", "total_amount", expected.alias("expected_total"))
        .withColumn("difference", F.col("total_amount") - F.col("expected_total"))
        .where(F.abs(F.col("difference")) > F.lit(tolerance))
    )


ZONE_ROLES = ("pickup", "dropoff")
ZONE_KINDS = ("null", "unlisted", "unknown")


def unlisted_zone_counts(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Records per role naming a NULL, unlisted or unknown zone; kinds with 0 included.

    Records are first counted per (role, zone id) in one pass, so the zone
    lookup joins a few hundred rows instead of every record.
    """
    per_zone = (
        raw.select(
            F.inline(
                F.array(
                    F.struct(F.lit("pickup").alias("role"), F.col(PICKUP_ZONE).alias("zone_id")),
                    F.struct(F.lit("dropoff").alias("role"), F.col(DROPOFF_ZONE).alias("zone_id")),
                )
            )
        )
        .groupBy("role", "zone_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = zones.select(F.col("LocationID").alias("zone_id"), F.col("Borough"), F.lit(True).alias("listed"))
    tagged = per_zone.join(listed, "zone_id", "left").withColumn(
        "kind",
        F.when(F.col("zone_id").isNull(), F.lit("null"))
        .when(F.col("listed").isNull(), F.lit("unlisted"))
        .when(F.col("Borough").isNull() | (F.col("Borough") == F.lit("Unknown")), F.lit("unknown")),
    )
    sums = tagged.agg(
        *[
            F.sum(F.when((F.col("role") == role) & (F.col("kind") == kind), F.col("n"))).alias(f"{role}_{kind}")
            for role in ZONE_ROLES
            for kind in ZONE_KINDS
        ]
    )
    entries = [
        F.struct(
            F.lit(role).alias("role"),
            F.lit(kind).alias("kind"),
            F.coalesce(F.col(f"{role}_{kind}"), F.lit(0)).cast("bigint").alias("row_count"),
        )
        for role in ZONE_ROLES
        for kind in ZONE_KINDS
    ]
    return sums.select(F.inline(F.array(*entries)))


# --- inspection ----------------------------------------------------------------

def row_count(df: DataFrame) -> DataFrame:
    """Number of records, one row."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and nullability of each column.

    Built from the schema alone; no data is read.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def schema_tree(df: DataFrame) -> str:
    """The schema as Spark's indented tree text, for display."""
    return df.schema.treeString()


def preview(df: DataFrame, n: int = 20, key: str = "trip_id") -> DataFrame:
    """The ``n`` rows with the smallest key, ordered by it (distributed top-k)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def code_value_counts(raw: DataFrame, columns: tuple[str, ...] = ("RatecodeID", "payment_type", "passenger_count")) -> DataFrame:
    """Rows per distinct value of each code column; NULL and NaN are groups of their own."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in columns
        ]
    )
    return (
        raw.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )

