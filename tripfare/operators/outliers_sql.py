"""Plain DuckDB SQL statement of the exact sequential Tukey fences, for checking them."""

from __future__ import annotations

from tripfare.operators.cleaning_sql import CLEAN_TRIPS_SQL


def exact_quartiles_sql(source: str, column: str) -> str:
    # the smallest value with at least p of the m values at or below it
    return f"""(SELECT count(*) AS m,
        min({column}) FILTER (WHERE pos >= ceil(0.25 * cnt)) AS q1,
        min({column}) FILTER (WHERE pos >= ceil(0.75 * cnt)) AS q3
      FROM (SELECT {column}, row_number() OVER (ORDER BY {column}) AS pos, count(*) OVER () AS cnt FROM {source}))"""


OUTLIER_FENCES_EXACT_SQL = f"""
WITH seg AS (SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE RatecodeID = 1),
f1 AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
       FROM {exact_quartiles_sql("seg", "fare_amount")} WHERE m > 0),
seg2 AS (SELECT seg.* FROM seg, f1 WHERE fare_amount BETWEEN f1.lower AND f1.upper),
f2 AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
       FROM {exact_quartiles_sql("seg2", "trip_distance")} WHERE m > 0)
SELECT 1 AS step, 'fare_amount' AS column_name, q1, q3, lower, upper, (SELECT count(*) FROM seg2) AS rows_kept FROM f1
UNION ALL
SELECT 2, 'trip_distance', q1, q3, lower, upper,
       (SELECT count(*) FROM seg2, f2 WHERE trip_distance BETWEEN f2.lower AND f2.upper) FROM f2
"""
