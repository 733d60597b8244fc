"""Plain SQL statements of the cleaning queries, for checking them with another engine.

NaN is tested through its text form: DuckDB may drop an ``isnan`` test when
the Parquet statistics of a column record no NaN, although the column has one.

Each constant is standalone DuckDB SQL over views named after the tables
(``trips``, ``taxi_zones``, ``rate_codes``, ``payment_types``). They state
what the Spark operators compute, one row at a time, without any of their
distributed tricks, so tests can compare the two on the same Parquet files.
"""

from __future__ import annotations

from tripfare.schema import MEAN_FILLED_COLUMNS


def _mode_sql(column: str, floating: bool, source: str) -> str:
    nan = f" AND NOT (CAST({column} AS VARCHAR) IN ('nan', '-nan'))" if floating else ""
    return (
        f"(SELECT v FROM (SELECT {column} AS v, count(*) AS c FROM {source} "
        f"WHERE {column} IS NOT NULL{nan} GROUP BY 1) ORDER BY c DESC, v LIMIT 1)"
    )


def _fill(column: str, fill: str, cast: str = "DOUBLE") -> str:
    return (
        f"CASE WHEN ({column} IS NULL OR (CAST({column} AS VARCHAR) IN ('nan', '-nan'))) AND {fill} IS NOT NULL "
        f"THEN CAST({fill} AS {cast}) ELSE {column} END"
    )


def fill_values_sql(source: str = "trips") -> str:
    """Modes of the code columns and means of the amount columns over all rows of ``source``."""
    return (
        "SELECT "
        + _mode_sql("RatecodeID", True, source) + " AS f_RatecodeID, "
        + _mode_sql("payment_type", False, source) + " AS f_payment_type, "
        + _mode_sql("passenger_count", True, source) + " AS f_passenger_count, "
        + ", ".join(
            f"(SELECT avg({c}) FROM {source} WHERE NOT (CAST({c} AS VARCHAR) IN ('nan', '-nan'))) AS f_{c}"
            for c in MEAN_FILLED_COLUMNS
        )
    )


FILL_VALUES_SQL = fill_values_sql()


def clean_trips_sql(source: str = "trips") -> str:
    """Cleaned trips of the raw records in ``source``."""
    return f"""
SELECT
  trip_id,
  tpep_pickup_datetime,
  tpep_dropoff_datetime,
  CASE WHEN pc IS NULL AND f_passenger_count IS NOT NULL
       THEN TRY_CAST(trunc(f_passenger_count) AS INTEGER) ELSE pc END AS passenger_count,
  trip_distance,
  CASE WHEN (RatecodeID IS NULL OR (CAST(RatecodeID AS VARCHAR) IN ('nan', '-nan'))) AND f_RatecodeID IS NOT NULL
       THEN f_RatecodeID ELSE RatecodeID END AS RatecodeID,
  PULocationID,
  DOLocationID,
  CASE WHEN payment_type IS NULL AND f_payment_type IS NOT NULL
       THEN f_payment_type ELSE payment_type END AS payment_type,
  fare_amount,
  {", ".join(_fill(c, "f_" + c) + " AS " + c for c in MEAN_FILLED_COLUMNS)},
  (floor(epoch_us(tpep_dropoff_datetime) / 1000000) - floor(epoch_us(tpep_pickup_datetime) / 1000000)) / 60.0
    AS duration_minutes,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week
FROM (
  SELECT t.*,
    CASE WHEN (CAST(passenger_count AS VARCHAR) IN ('nan', '-nan')) THEN NULL
         ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END AS pc
  FROM {source} t
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND fare_amount > 0 AND NOT (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'))
    AND trip_distance > 0 AND NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'))
) r, ({fill_values_sql(source)}) f
"""


# Cleaned trips.
CLEAN_TRIPS_SQL = clean_trips_sql()

# The fill values as a table.
FILL_VALUES_TABLE_SQL = f"""
SELECT column_name, method, fill_value FROM ({FILL_VALUES_SQL}) f,
LATERAL (VALUES
  ('RatecodeID', 'mode', CAST(f_RatecodeID AS DOUBLE)),
  ('payment_type', 'mode', CAST(f_payment_type AS DOUBLE)),
  ('passenger_count', 'mode', CAST(f_passenger_count AS DOUBLE)),
  {", ".join(f"('{c}', 'mean', f_{c})" for c in MEAN_FILLED_COLUMNS)}
) v(column_name, method, fill_value)
"""

# Rejected raw records with the first rule they break.
QUARANTINE_SQL = """
SELECT trip_id, CASE
  WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup_time'
  WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff_time'
  WHEN PULocationID IS NULL THEN 'missing_pickup_zone'
  WHEN DOLocationID IS NULL THEN 'missing_dropoff_zone'
  WHEN fare_amount IS NULL OR (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')) OR fare_amount <= 0 THEN 'bad_fare'
  WHEN trip_distance IS NULL OR (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) OR trip_distance <= 0 THEN 'bad_distance'
END AS reason
FROM trips
WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
   OR PULocationID IS NULL OR DOLocationID IS NULL
   OR fare_amount IS NULL OR (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')) OR fare_amount <= 0
   OR trip_distance IS NULL OR (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) OR trip_distance <= 0
"""

# Row counts per cleaning stage.
CLEAN_STAGE_COUNTS_SQL = f"""
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM trips)),
  (2, 'positive', (SELECT count(*) FROM trips WHERE fare_amount > 0 AND NOT (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'))
                                              AND trip_distance > 0 AND NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')))),
  (3, 'cleaned', (SELECT count(*) FROM ({CLEAN_TRIPS_SQL}))),
  (4, 'negative_duration', (SELECT count(*) FROM ({CLEAN_TRIPS_SQL}) WHERE duration_minutes < 0)),
  (5, 'segment', (SELECT count(*) FROM ({CLEAN_TRIPS_SQL}) WHERE RatecodeID = 1))
) v(stage_no, stage, row_count)
"""

# Derived time columns of every raw record.
TRIP_TIME_FEATURES_SQL = """
SELECT trip_id,
  (floor(epoch_us(tpep_dropoff_datetime) / 1000000) - floor(epoch_us(tpep_pickup_datetime) / 1000000)) / 60.0
    AS duration_minutes,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
  CASE WHEN (CAST(passenger_count AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END
    AS passenger_count
FROM trips
"""

PREVIEW_CLEANED_TRIPS_SQL = f"SELECT * FROM ({CLEAN_TRIPS_SQL}) ORDER BY trip_id LIMIT 20"
