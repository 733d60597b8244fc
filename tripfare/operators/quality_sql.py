"""Plain DuckDB SQL statements of the record checks and inspection queries."""

from __future__ import annotations

from pyspark.sql import types as T

from tripfare.operators.cleaning_sql import CLEAN_TRIPS_SQL
from tripfare.operators.drift import AMOUNT_COLUMNS, CODE_COLUMNS
from tripfare.schema import TRIP_SCHEMA

_CLEAN = f"WITH clean AS ({CLEAN_TRIPS_SQL})"

SCAN_TRIPS_SQL = "SELECT " + ", ".join(f.name for f in TRIP_SCHEMA.fields) + " FROM trips"

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM trips"

PREVIEW_TRIPS_SQL = SCAN_TRIPS_SQL + " ORDER BY trip_id LIMIT 20"

CODE_VALUE_COUNTS_SQL = """
SELECT 'RatecodeID' AS column_name, RatecodeID AS value, count(*) AS row_count FROM trips GROUP BY 2
UNION ALL
SELECT 'payment_type', CAST(payment_type AS DOUBLE), count(*) FROM trips GROUP BY 2
UNION ALL
SELECT 'passenger_count', passenger_count, count(*) FROM trips GROUP BY 2
"""


def _profile(name: str, dtype: T.DataType) -> str:
    floating = isinstance(dtype, (T.DoubleType, T.FloatType))
    numeric = isinstance(dtype, T.NumericType)
    real = f"{name} IS NOT NULL" + (f" AND NOT (CAST({name} AS VARCHAR) IN ('nan', '-nan'))" if floating else "")
    nan = f"count(*) FILTER (WHERE (CAST({name} AS VARCHAR) IN ('nan', '-nan')))" if floating else "CAST(0 AS BIGINT)"
    neg = f"count(*) FILTER (WHERE {real} AND {name} < 0)" if numeric else "CAST(0 AS BIGINT)"
    zero = f"count(*) FILTER (WHERE {real} AND {name} = 0)" if numeric else "CAST(0 AS BIGINT)"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
        f"{nan} AS nan_count, {neg} AS negative_count, {zero} AS zero_count FROM trips"
    )


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile(f.name, f.dataType) for f in TRIP_SCHEMA.fields)

DEDUPE_TRIPS_SQL = SCAN_TRIPS_SQL + " QUALIFY row_number() OVER (PARTITION BY trip_id) = 1"

DUPLICATE_REPORT_SQL = "SELECT trip_id, count(*) AS copies FROM trips GROUP BY 1 HAVING count(*) >= 2"

OUT_OF_SPAN_TRIPS_SQL = """
SELECT trip_id, tpep_pickup_datetime,
       CASE WHEN tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00' THEN 'before' ELSE 'after' END AS side
FROM trips
WHERE tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00'
   OR tpep_pickup_datetime >= TIMESTAMP '2022-04-01 00:00:00'
"""

DURATION_ANOMALIES_SQL = f"""{_CLEAN}
SELECT trip_id, duration_minutes,
       CASE WHEN duration_minutes < 0 THEN 'negative' WHEN duration_minutes = 0 THEN 'zero' ELSE 'over_day' END AS kind
FROM clean WHERE duration_minutes < 0 OR duration_minutes = 0 OR duration_minutes > 1440
"""

SPEED_OUTLIERS_SQL = f"""{_CLEAN}
SELECT trip_id, trip_distance, duration_minutes, trip_distance / (duration_minutes / 60.0) AS mph
FROM clean WHERE duration_minutes > 0 AND trip_distance / (duration_minutes / 60.0) > 100
"""

_PART = "coalesce(CASE WHEN (CAST({c} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c} END, 0.0)"
_EXPECTED = " + ".join(
    _PART.format(c=c)
    for c in (
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
    )
)

AMOUNT_CONSISTENCY_CHECK_SQL = f"""
SELECT trip_id, total_amount, expected_total, total_amount - expected_total AS difference
FROM (SELECT trip_id, total_amount, {_EXPECTED} AS expected_total FROM trips
      WHERE total_amount IS NOT NULL AND NOT (CAST(total_amount AS VARCHAR) IN ('nan', '-nan')))
WHERE abs(total_amount - expected_total) > 0.01
"""

UNLISTED_ZONE_COUNTS_SQL = """
WITH ids AS (
  SELECT 'pickup' AS role, PULocationID AS zone_id FROM trips
  UNION ALL SELECT 'dropoff', DOLocationID FROM trips),
k AS (
  SELECT role, CASE WHEN zone_id IS NULL THEN 'null'
                    WHEN z.LocationID IS NULL THEN 'unlisted'
                    WHEN z.Borough IS NULL OR z.Borough = 'Unknown' THEN 'unknown' END AS kind
  FROM ids LEFT JOIN taxi_zones z ON z.LocationID = ids.zone_id)
SELECT g.role, g.kind, (SELECT count(*) FROM k WHERE k.role = g.role AND k.kind = g.kind) AS row_count
FROM (VALUES ('pickup', 'null'), ('pickup', 'unlisted'), ('pickup', 'unknown'),
             ('dropoff', 'null'), ('dropoff', 'unlisted'), ('dropoff', 'unknown')) g(role, kind)
"""

# Columns of the trip table with Spark's type names; every column read from a file may hold NULL.
SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
         AS data_type,
       true AS nullable
FROM information_schema.columns WHERE table_name = 'trips' ORDER BY ordinal_position
"""


def _drift_sql(column: str, distance: str) -> str:
    """One column's drift: every month's share of each value that occurs anywhere, beside the base month's."""
    return f"""
SELECT * FROM (
  WITH r AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
                    CASE WHEN CAST({column} AS VARCHAR) NOT IN ('nan', '-nan') THEN {column} END AS v
             FROM trips WHERE tpep_pickup_datetime IS NOT NULL),
  months AS (SELECT month, count(*) AS row_count, 1 - count(v) / count(*) AS missing_share, count(v) AS known FROM r GROUP BY 1),
  n AS (SELECT month, v, count(*) AS n FROM r WHERE v IS NOT NULL GROUP BY 1, 2),
  grid AS (SELECT m.month, x.v, coalesce(n.n, 0) / m.known AS share
           FROM (SELECT * FROM months WHERE known > 0) m CROSS JOIN (SELECT DISTINCT v FROM n) x
           LEFT JOIN n ON n.month = m.month AND n.v = x.v),
  shares AS (SELECT *, sum(share) OVER (PARTITION BY month ORDER BY v) AS up_to FROM grid),
  apart AS (SELECT a.month, {distance} AS distance
            FROM shares a JOIN shares b ON b.v = a.v AND b.month = DATE '2022-01-01' GROUP BY 1)
  SELECT m.month, '{column}' AS column_name, m.row_count, m.missing_share, base.missing_share AS base_missing_share, apart.distance
  FROM months m LEFT JOIN months base ON base.month = DATE '2022-01-01' LEFT JOIN apart ON apart.month = m.month
  WHERE m.month <> DATE '2022-01-01')"""


MONTHLY_DRIFT_REPORT_SQL = " UNION ALL ".join(
    [_drift_sql(c, "sum(abs(a.share - b.share)) / 2") for c in CODE_COLUMNS]
    + [_drift_sql(c, "max(abs(a.up_to - b.up_to))") for c in AMOUNT_COLUMNS]
)
