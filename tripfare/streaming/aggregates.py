"""Running demand aggregates over a stream of trip records.

Aggregation state lives in the query's checkpoint, so the totals survive a
restart. Results are written through :class:`CommittedBatchSink`:

* hour and date totals have a small, calendar-bounded key space and keep
  every row however late it arrives; each micro-batch writes the complete
  result, and a read takes the latest committed one;
* zone × 15-minute windows are bounded by a watermark on the pickup time;
  each micro-batch writes only the windows it changed, and a read takes the
  latest committed value of each window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.operators.cleaning import valid_trip
from tripfare.operators.quality import SPAN_END, SPAN_START
from tripfare.schema import FARE, PICKUP, PICKUP_ZONE
from tripfare.streaming.sink import CommittedBatchSink
from tripfare.streaming.source import run_to_completion

# How late (in pickup time) a record may arrive and still update its window. Only
# pickups inside the data set's span of 90 days count, so none can be later.
DEFAULT_LATENESS = "90 days"
WINDOW_LENGTH = "15 minutes"

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_date", T.DateType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("fare_total", T.DoubleType()),
    ]
)

ZONE_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
    ]
)


def _snapshot_sink(table_dir: str) -> CommittedBatchSink:
    return CommittedBatchSink(table_dir, lambda batch: {"snapshot": batch})


def _start_complete(result: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool):
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_sink(table_dir))
    )
    return run_to_completion(writer, available_now)


def _latest_snapshot(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot, read from its own folder only.

    Snapshots accumulate one per micro-batch; the commit list (one row per
    batch) names the newest, so a read never lists the older ones.
    """
    sink = _snapshot_sink(table_dir)
    last = sink.commits(spark).orderBy(F.col("batch_id").desc()).limit(1).collect()
    if not last:
        return spark.createDataFrame([], schema)
    batch_id, attempt = last[0]["batch_id"], last[0]["attempt"]
    return spark.read.schema(schema).parquet(f"{sink.root}/snapshot/batch_id={batch_id}/attempt={attempt}")


def hourly_demand_updates(stream: DataFrame) -> DataFrame:
    """Running trips and average fare per pickup hour of records passing the keep rule."""
    return (
        stream.where(valid_trip())
        .groupBy(F.hour(PICKUP).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.avg(FARE).alias("avg_fare"))
    )


def start_hourly_demand(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    return _start_complete(hourly_demand_updates(stream), table_dir, checkpoint_dir, available_now)


def read_hourly_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    return _latest_snapshot(spark, table_dir, HOURLY_SCHEMA).orderBy("pickup_hour")


def daily_totals_updates(stream: DataFrame) -> DataFrame:
    """Running trips and fare total per pickup date of records passing the keep rule."""
    return (
        stream.where(valid_trip())
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum(FARE).alias("fare_total"))
    )


def start_daily_totals(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    return _start_complete(daily_totals_updates(stream), table_dir, checkpoint_dir, available_now)


def read_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return _latest_snapshot(spark, table_dir, DAILY_SCHEMA)


def zone_window_updates(
    stream: DataFrame,
    lateness: str = DEFAULT_LATENESS,
    span_start: str = SPAN_START,
    span_end: str = SPAN_END,
) -> DataFrame:
    """Trips and average fare per pickup zone and 15-minute pickup window.

    Only pickups inside the data set's span count. State for a window is
    dropped once the watermark (latest pickup seen minus ``lateness``)
    passes its end.
    """
    pickup = F.col(PICKUP)
    in_span = (pickup >= F.lit(span_start).cast("timestamp_ntz")) & (pickup < F.lit(span_end).cast("timestamp_ntz"))
    # Watermarks need a zoned timestamp: read the wall clock as UTC seconds, so
    # windows align to wall-clock quarter hours whatever the session zone.
    event_time = F.timestamp_seconds(F.unix_timestamp(PICKUP))
    return (
        stream.where(valid_trip() & in_span)
        .withColumn("_event_time", event_time)
        .withWatermark("_event_time", lateness)
        .groupBy(PICKUP_ZONE, F.window("_event_time", WINDOW_LENGTH).alias("w"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.avg(FARE).alias("avg_fare"))
        .select(PICKUP_ZONE, wall_clock(F.col("w.start")).alias("window_start"), "trip_count", "avg_fare")
    )


def wall_clock(utc_time: F.Column) -> F.Column:
    """Zone-less timestamp with the same reading as ``utc_time`` in UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_micros(utc_time).cast("decimal(20,0)") / F.lit(1_000_000))


def start_zone_window_demand(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, lateness: str = DEFAULT_LATENESS, available_now: bool = True
):
    writer = (
        zone_window_updates(stream, lateness)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_zone_window_sink(table_dir))
    )
    return run_to_completion(writer, available_now)


def _latest_per_window(updates: DataFrame) -> DataFrame:
    latest = Window.partitionBy(PICKUP_ZONE, "window_start").orderBy(F.col("batch_id").desc())
    return (
        updates.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def _zone_window_sink(table_dir: str) -> CommittedBatchSink:
    return CommittedBatchSink(table_dir, lambda batch: {"updates": batch})


def read_zone_window_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest committed value of every (zone, window)."""
    updates = _zone_window_sink(table_dir).read(spark, "updates", ZONE_WINDOW_SCHEMA)
    return _latest_per_window(updates).select(*ZONE_WINDOW_SCHEMA.fieldNames())
