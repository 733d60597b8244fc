"""Declared schemas and column groups of the trip tables.

The raw trip table is a flat record per metered trip. Cleaning keeps it flat:
it drops two columns, casts the passenger count and appends three derived
columns. Everything that names columns reads them from here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip record, in stored order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

TAXI_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

RATE_CODE_SCHEMA = T.StructType(
    [
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("rate_code_desc", T.StringType()),
    ]
)

PAYMENT_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("payment_type", T.LongType()),
        T.StructField("payment_desc", T.StringType()),
    ]
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
FARE = "fare_amount"
DISTANCE = "trip_distance"
RATE_CODE = "RatecodeID"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"

# Columns that cleaning removes from every record.
DROPPED_COLUMNS = ("VendorID", "store_and_fwd_flag")

# Columns a record must have (not NULL, not NaN) to be kept.
REQUIRED_COLUMNS = (PICKUP, DROPOFF, PICKUP_ZONE, DROPOFF_ZONE, FARE, DISTANCE)

# Code columns whose gaps are filled with the most frequent raw value.
MODE_FILLED_COLUMNS = ("RatecodeID", "payment_type", "passenger_count")

# Amount columns whose gaps are filled with the raw mean.
MEAN_FILLED_COLUMNS = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# Columns cleaning cannot work without.
CLEANING_INPUT_COLUMNS = REQUIRED_COLUMNS + MODE_FILLED_COLUMNS


def cleaned_schema(raw: T.StructType = TRIP_SCHEMA) -> T.StructType:
    """Schema of cleaned trips derived from a raw schema."""
    fields = []
    for f in raw.fields:
        if f.name in DROPPED_COLUMNS:
            continue
        if f.name == "passenger_count":
            fields.append(T.StructField(f.name, T.IntegerType()))
        else:
            fields.append(T.StructField(f.name, f.dataType))
    fields += [
        T.StructField("duration_minutes", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day_of_week", T.IntegerType()),
    ]
    return T.StructType(fields)


CLEANED_SCHEMA = cleaned_schema()
