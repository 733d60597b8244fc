"""Plain DuckDB SQL statements of the sampled chart queries, for checking them.

A row is in the sample when the first 8 hex digits of
md5('sample:<seed>:<trip_id>'), read as an unsigned integer and divided by
2^32, fall below the fraction: the same rule as the Spark operator.
"""

from __future__ import annotations

from tripfare.operators.demand_sql import PLAUSIBLE_SQL, histogram_sql
from tripfare.operators.cleaning_sql import CLEAN_TRIPS_SQL


def in_sample_sql(seed: int, fraction: float = 0.1) -> str:
    return (
        f"CAST('0x' || substr(md5('sample:{seed}:' || CAST(trip_id AS VARCHAR)), 1, 8) AS BIGINT)"
        f" / 4294967296.0 < {fraction}"
    )


_CLEAN = f"WITH clean AS ({CLEAN_TRIPS_SQL})"

SAMPLE_TRIPS_SQL = f"{_CLEAN} SELECT * FROM clean WHERE {in_sample_sql(36)}"

DISTANCE_FARE_POINTS_SQL = f"""{_CLEAN}
SELECT trip_id, trip_distance, fare_amount FROM clean WHERE {PLAUSIBLE_SQL} AND {in_sample_sql(42)}
"""

FARE_HISTOGRAM_SAMPLED_SQL = histogram_sql(
    f"SELECT fare_amount AS x FROM clean WHERE {in_sample_sql(36)}", 50, "trip_count"
)

FARE_CENTRAL_TENDENCY_SAMPLED_SQL = f"""{_CLEAN},
v AS (SELECT fare_amount AS x FROM clean WHERE fare_amount BETWEEN 0 AND 100 AND {in_sample_sql(36)})
SELECT (SELECT count(*) FROM v) AS n, (SELECT avg(x) FROM v) AS mean_fare,
       (SELECT median(x) FROM v) AS median_fare,
       (SELECT x FROM v GROUP BY x ORDER BY count(*) DESC, x LIMIT 1) AS mode_fare
"""

DISTANCE_FARE_TREND_SAMPLED_SQL = f"""{_CLEAN},
p AS (SELECT trip_distance AS x, fare_amount AS y, {in_sample_sql(42)} AS s FROM clean WHERE {PLAUSIBLE_SQL}),
a AS (SELECT count(*) AS n,
             CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
                  ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r FROM p),
b AS (SELECT count(*) AS sample_n,
             CASE WHEN var_pop(x) = 0 THEN NULL ELSE covar_pop(x, y) / var_pop(x) END AS slope,
             CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept
      FROM p WHERE s)
SELECT a.n, a.r, b.sample_n, b.slope, b.intercept FROM a, b
"""
