"""Plain DuckDB SQL statements of the final tables of the streaming jobs.

Once every record has been read, each streaming job must hold the same table
as a batch query over all records; these statements state that table.
"""

from __future__ import annotations

from tripfare.operators.cleaning_sql import CLEAN_TRIPS_SQL, clean_trips_sql
from tripfare.operators.demand_sql import HOURLY_DEMAND_SQL

INCREMENTAL_CLEAN_TRIPS_SQL = CLEAN_TRIPS_SQL

UPSERT_CLEANED_TRIPS_SQL = (
    "WITH deduped AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1) "
    + clean_trips_sql("deduped")
)

HOURLY_DEMAND_STREAM_SQL = HOURLY_DEMAND_SQL

DAILY_TOTALS_STREAM_SQL = f"""WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS fare_total
FROM clean GROUP BY 1
"""

ZONE_WINDOW_DEMAND_STREAM_SQL = f"""WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT PULocationID, time_bucket(INTERVAL '15 minutes', tpep_pickup_datetime) AS window_start,
       count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM clean
WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2022-04-01 00:00:00'
GROUP BY 1, 2
"""

DEDUPE_TRIPS_STREAM_SQL = """
SELECT trip_id, VendorID, tpep_pickup_datetime, fare_amount, trip_distance
FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1
"""
