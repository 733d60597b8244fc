"""Plain DuckDB SQL statements of the demand and chart reports, for checking them.

Each statement reads the cleaned trips from :data:`CLEAN_TRIPS_SQL` as a
common table expression named ``clean``.
"""

from __future__ import annotations

from tripfare.operators.cleaning_sql import CLEAN_TRIPS_SQL

_CLEAN = f"WITH clean AS ({CLEAN_TRIPS_SQL})"

HOURLY_DEMAND_SQL = f"""{_CLEAN}
SELECT pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM clean GROUP BY pickup_hour ORDER BY pickup_hour
"""

HOURLY_DEMAND_BY_WEEKDAY_SQL = f"""{_CLEAN}
SELECT pickup_day_of_week, pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(duration_minutes) AS avg_duration_minutes
FROM clean GROUP BY 1, 2
"""

DAILY_DEMAND_SQL = f"""{_CLEAN}
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count,
       sum(fare_amount) AS fare_total, sum(total_amount) AS total_amount_sum,
       avg(trip_distance) AS avg_distance
FROM clean GROUP BY 1
"""

MONTHLY_SUMMARY_SQL = f"""{_CLEAN}
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trip_count,
       sum(total_amount) AS total_amount_sum, avg(fare_amount) AS avg_fare,
       CASE WHEN sum(CASE WHEN payment_type = 1 THEN fare_amount END) = 0 THEN NULL
            ELSE sum(CASE WHEN payment_type = 1 THEN tip_amount END)
                 / sum(CASE WHEN payment_type = 1 THEN fare_amount END) END AS card_tip_share,
       avg(duration_minutes) AS avg_duration_minutes
FROM clean GROUP BY 1
"""

ROLLING_7DAY_DEMAND_SQL = f"""{_CLEAN},
daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count FROM clean GROUP BY 1)
SELECT d.pickup_date, d.trip_count,
       CAST((SELECT sum(e.trip_count) FROM daily e
             WHERE e.pickup_date BETWEEN d.pickup_date - INTERVAL 6 DAY AND d.pickup_date) AS BIGINT) AS trips_7d,
       (SELECT sum(e.trip_count) FROM daily e
        WHERE e.pickup_date BETWEEN d.pickup_date - INTERVAL 6 DAY AND d.pickup_date) / 7.0 AS avg_7d
FROM daily d
"""

ZONE_DEMAND_SQL = f"""{_CLEAN},
z AS (SELECT PULocationID, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
      FROM clean GROUP BY 1)
SELECT z.PULocationID, tz.Borough, tz.Zone, z.trip_count,
       z.trip_count / (SELECT count(*) FROM clean) AS share, z.avg_fare, z.avg_distance
FROM z LEFT JOIN taxi_zones tz ON tz.LocationID = z.PULocationID
"""

TOP_ROUTES_SQL = f"""{_CLEAN},
p AS (SELECT PULocationID, DOLocationID, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
             avg(duration_minutes) AS avg_duration_minutes FROM clean GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY trip_count DESC, PULocationID, DOLocationID) AS INTEGER) AS rank
      FROM p)
SELECT r.rank, r.PULocationID, r.DOLocationID, a.Zone AS pickup_zone, b.Zone AS dropoff_zone,
       r.trip_count, r.avg_fare, r.avg_duration_minutes
FROM r LEFT JOIN taxi_zones a ON a.LocationID = r.PULocationID
       LEFT JOIN taxi_zones b ON b.LocationID = r.DOLocationID
WHERE r.rank <= 20 ORDER BY r.rank
"""

BOROUGH_FLOWS_SQL = f"""{_CLEAN}
SELECT a.Borough AS pickup_borough, b.Borough AS dropoff_borough, count(*) AS trip_count,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM clean c LEFT JOIN taxi_zones a ON a.LocationID = c.PULocationID
             LEFT JOIN taxi_zones b ON b.LocationID = c.DOLocationID
GROUP BY 1, 2
"""

TOP_PICKUP_ZONES_PER_HOUR_SQL = f"""{_CLEAN},
c AS (SELECT pickup_hour, PULocationID, count(*) AS trip_count FROM clean GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_hour ORDER BY trip_count DESC, PULocationID) AS INTEGER) AS rank,
             trip_count / sum(trip_count) OVER (PARTITION BY pickup_hour) AS share FROM c)
SELECT pickup_hour, rank, PULocationID, trip_count, share FROM r WHERE rank <= 5
"""

ZONE_HOUR_DEMAND_SQL = f"""{_CLEAN}
SELECT PULocationID, pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM clean GROUP BY 1, 2
"""

AIRPORT_TRIP_SUMMARY_SQL = f"""{_CLEAN},
air AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone IN ('Airports', 'FAR')),
t AS (SELECT c.*,
        CASE WHEN c.PULocationID IN (SELECT LocationID FROM air) THEN 'from_airport'
             WHEN c.DOLocationID IN (SELECT LocationID FROM air) THEN 'to_airport' END AS direction,
        CASE WHEN c.PULocationID IN (SELECT LocationID FROM air) THEN c.PULocationID
             ELSE c.DOLocationID END AS LocationID
      FROM clean c)
SELECT direction, LocationID, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, avg(duration_minutes) AS avg_duration_minutes,
       sum(airport_fee) AS airport_fee_total, count(*) FILTER (WHERE RatecodeID = 2) AS flat_rate_trips
FROM t WHERE direction IS NOT NULL GROUP BY 1, 2
"""

FARE_BY_RATE_CODE_SQL = f"""{_CLEAN},
s AS (SELECT RatecodeID, count(*) AS trip_count, avg(fare_amount) AS avg_fare, min(fare_amount) AS min_fare,
             max(fare_amount) AS max_fare, median(fare_amount) AS median_fare, avg(trip_distance) AS avg_distance
      FROM clean GROUP BY 1)
SELECT s.RatecodeID, r.rate_code_desc, s.trip_count, s.avg_fare, s.min_fare, s.max_fare, s.median_fare, s.avg_distance
FROM s LEFT JOIN rate_codes r ON CAST(r.RatecodeID AS DOUBLE) = s.RatecodeID
"""

PAYMENT_MIX_SQL = """
WITH s AS (
  SELECT payment_type, count(*) AS trip_count, sum(total_amount) AS total_amount_sum,
         sum(tip_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount > 0)
         / sum(fare_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount > 0)
           AS tip_rate
  FROM trips GROUP BY 1)
SELECT s.payment_type, p.payment_desc, s.trip_count, s.trip_count / (SELECT count(*) FROM trips) AS share,
       s.total_amount_sum, s.tip_rate
FROM s LEFT JOIN payment_types p ON p.payment_type = s.payment_type
"""

TIP_RATE_BY_HOUR_SQL = f"""{_CLEAN}
SELECT pickup_hour, count(*) AS card_trips,
       CASE WHEN sum(fare_amount) = 0 THEN NULL ELSE sum(tip_amount) / sum(fare_amount) END AS tip_rate,
       count(*) FILTER (WHERE tip_amount = 0) / count(*) AS zero_tip_share
FROM clean WHERE payment_type = 1 GROUP BY 1
"""

PLAUSIBLE_SQL = "fare_amount > 0 AND fare_amount <= 100 AND trip_distance > 0 AND trip_distance < 50"

FARE_PER_MILE_BY_ZONE_SQL = f"""{_CLEAN}
SELECT PULocationID, count(*) AS trip_count, sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
       sum(trip_distance) / (sum(duration_minutes) / 60.0) AS avg_mph
FROM clean WHERE {PLAUSIBLE_SQL} AND duration_minutes > 0 GROUP BY 1
"""

DISTANCE_FARE_BY_HOUR_SQL = f"""{_CLEAN}
SELECT pickup_hour, count(*) AS n,
       CASE WHEN var_pop(trip_distance) = 0 OR var_pop(fare_amount) = 0 THEN NULL
            ELSE covar_pop(trip_distance, fare_amount) / sqrt(var_pop(trip_distance) * var_pop(fare_amount)) END AS r,
       CASE WHEN var_pop(trip_distance) = 0 THEN NULL
            ELSE covar_pop(trip_distance, fare_amount) / var_pop(trip_distance) END AS slope,
       CASE WHEN var_pop(trip_distance) = 0 THEN NULL
            ELSE avg(fare_amount) - covar_pop(trip_distance, fare_amount) / var_pop(trip_distance) * avg(trip_distance)
       END AS intercept
FROM clean WHERE {PLAUSIBLE_SQL} GROUP BY 1
"""

FARE_DISTRIBUTION_BY_ZONE_SQL = f"""{_CLEAN},
o AS (SELECT PULocationID, fare_amount,
             row_number() OVER (PARTITION BY PULocationID ORDER BY fare_amount) AS pos,
             count(*) OVER (PARTITION BY PULocationID) AS m
      FROM clean)
SELECT PULocationID, count(*) AS trip_count,
       min(fare_amount) FILTER (WHERE pos >= ceil(0.25 * m)) AS q1,
       min(fare_amount) FILTER (WHERE pos >= ceil(0.5 * m)) AS median,
       min(fare_amount) FILTER (WHERE pos >= ceil(0.75 * m)) AS q3,
       avg(fare_amount) AS avg_fare
FROM o GROUP BY 1
"""


def histogram_sql(values_sql: str, bins: int, count_name: str) -> str:
    return f"""{_CLEAN},
v AS ({values_sql}),
s AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
p AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)
               / {float(bins)} AS w
      FROM s WHERE lo0 IS NOT NULL),
g AS (SELECT x, lo, w, greatest(least(CAST(floor((x - lo) / w) AS BIGINT), {bins - 1}), 0) AS k FROM v, p),
b AS (SELECT CASE WHEN x < lo + k * w AND k > 0 THEN k - 1
                  WHEN x >= lo + (k + 1) * w AND k < {bins - 1} THEN k + 1 ELSE k END AS bin FROM g)
SELECT CAST(i.range AS INTEGER) AS bin, p.lo + i.range * p.w AS lower, p.lo + (i.range + 1) * p.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = i.range) AS {count_name}
FROM range({bins}) i, p ORDER BY bin
"""


FARE_HISTOGRAM_SQL = histogram_sql("SELECT fare_amount AS x FROM clean", 50, "trip_count")

FARE_HISTOGRAM_0_100_SQL = histogram_sql(
    "SELECT fare_amount AS x FROM clean WHERE fare_amount BETWEEN 0 AND 100", 50, "trip_count"
)

FARE_CENTRAL_TENDENCY_SQL = f"""{_CLEAN},
v AS (SELECT fare_amount AS x FROM clean WHERE fare_amount BETWEEN 0 AND 100)
SELECT (SELECT count(*) FROM v) AS n, (SELECT avg(x) FROM v) AS mean_fare,
       (SELECT median(x) FROM v) AS median_fare,
       (SELECT x FROM v GROUP BY x ORDER BY count(*) DESC, x LIMIT 1) AS mode_fare
"""

DISTANCE_FARE_RELATION_SQL = f"""{_CLEAN}
SELECT count(*) AS n,
       CASE WHEN var_pop(trip_distance) = 0 OR var_pop(fare_amount) = 0 THEN NULL
            ELSE covar_pop(trip_distance, fare_amount) / sqrt(var_pop(trip_distance) * var_pop(fare_amount)) END AS r,
       CASE WHEN var_pop(trip_distance) = 0 THEN NULL
            ELSE covar_pop(trip_distance, fare_amount) / var_pop(trip_distance) END AS slope,
       CASE WHEN var_pop(trip_distance) = 0 THEN NULL
            ELSE avg(fare_amount) - covar_pop(trip_distance, fare_amount) / var_pop(trip_distance) * avg(trip_distance)
       END AS intercept
FROM clean WHERE {PLAUSIBLE_SQL}
"""

DISTANCE_FARE_DENSITY_SQL = f"""{_CLEAN},
cells AS (SELECT cast(floor(trip_distance) AS INT) AS i, cast(least(floor(fare_amount / 2), 49) AS INT) AS j, count(*) AS n
          FROM clean WHERE {PLAUSIBLE_SQL} GROUP BY ALL)
SELECT cast(a.range AS INT) AS distance_bin, cast(b.range AS INT) AS fare_bin, cast(a.range AS DOUBLE) AS distance_from,
       cast(2 * b.range AS DOUBLE) AS fare_from, coalesce(n, 0) AS trip_count
FROM range(50) a CROSS JOIN range(50) b LEFT JOIN cells ON i = a.range AND j = b.range
"""

DISTANCE_FARE_BAND_SQL = f"""{_CLEAN},
s AS (SELECT count(*) AS n, avg(trip_distance) AS mx, avg(fare_amount) AS my,
             regr_sxx(fare_amount, trip_distance) AS sxx, regr_syy(fare_amount, trip_distance) AS syy,
             regr_sxy(fare_amount, trip_distance) AS sxy,
             min(trip_distance) AS lo, max(trip_distance) AS hi
      FROM clean WHERE {PLAUSIBLE_SQL}),
f AS (SELECT *, sxy / sxx AS b, my - sxy / sxx * mx AS a,
             sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0)) AS s FROM s WHERE n >= 3 AND sxx > 0),
pts AS (SELECT CAST(i.range AS INTEGER) AS point, lo + i.range * ((hi - lo) / 99.0) AS x, f.* FROM f, range(100) i)
SELECT point, x AS trip_distance, a + b * x AS fit,
       a + b * x - 1.96 * s * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS lower,
       a + b * x + 1.96 * s * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS upper
FROM pts ORDER BY point
"""

TIP_RATE_BY_ZONE_SQL = f"""{_CLEAN},
z AS (SELECT PULocationID, count(*) AS card_trips,
             CASE WHEN sum(fare_amount) = 0 THEN NULL ELSE sum(tip_amount) / sum(fare_amount) END AS tip_rate,
             count(*) FILTER (WHERE tip_amount = 0) / count(*) AS zero_tip_share
      FROM clean WHERE payment_type = 1 GROUP BY 1)
SELECT z.PULocationID, tz.Borough, tz.Zone, z.card_trips, z.tip_rate, z.zero_tip_share
FROM z LEFT JOIN taxi_zones tz ON tz.LocationID = z.PULocationID
"""

FARE_PER_MINUTE_BY_HOUR_SQL = f"""{_CLEAN}
SELECT pickup_hour, count(*) AS trip_count, sum(fare_amount) / sum(duration_minutes) AS fare_per_minute,
       avg(duration_minutes) AS avg_duration_minutes
FROM clean WHERE {PLAUSIBLE_SQL} AND duration_minutes > 0 GROUP BY 1
"""

SURCHARGE_INCIDENCE_SQL = """
SELECT PULocationID, count(*) AS trip_count,
       count(CASE WHEN CAST(congestion_surcharge AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS congestion_known,
       avg(CASE WHEN CAST(congestion_surcharge AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST(congestion_surcharge > 0 AS INTEGER) END) AS congestion_share,
       count(CASE WHEN CAST(airport_fee AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS airport_fee_known,
       avg(CASE WHEN CAST(airport_fee AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST(airport_fee > 0 AS INTEGER) END) AS airport_fee_share
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan')
GROUP BY PULocationID
"""

TAXIS_IN_USE_SQL = f"""{_CLEAN},
trip AS (SELECT DISTINCT trip_id, date_trunc('second', tpep_pickup_datetime) AS s, date_trunc('second', tpep_dropoff_datetime) AS e
         FROM clean WHERE duration_minutes > 0 AND duration_minutes <= 1440),
part AS (SELECT h AS hour_start, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
         FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h FROM trip)),
under_way AS (SELECT a.hour_start, a.s, count(*) AS n
              FROM (SELECT DISTINCT hour_start, s FROM part) a
              JOIN part b ON a.hour_start = b.hour_start AND b.s <= a.s AND a.s < b.e GROUP BY 1, 2)
SELECT p.hour_start, p.trip_count, u.peak, p.average
FROM (SELECT hour_start, count(*) AS trip_count, sum(epoch(e - s)) / 3600.0 AS average FROM part GROUP BY 1) p
JOIN (SELECT hour_start, max(n) AS peak FROM under_way GROUP BY 1) u ON u.hour_start = p.hour_start
"""

UPFRONT_FARE_QUOTES_SQL = f"""{_CLEAN},
trip AS (SELECT DISTINCT trip_id, tpep_pickup_datetime AS t, PULocationID AS p, DOLocationID AS d, pickup_hour AS h,
                fare_amount AS f, duration_minutes AS m FROM clean),
past AS (SELECT * FROM trip WHERE t < TIMESTAMP '2022-03-01'),
by_hour AS (SELECT p, d, h, median(f) AS f, median(m) AS m FROM past GROUP BY 1, 2, 3 HAVING count(*) >= 20),
by_route AS (SELECT p, d, median(f) AS f, median(m) AS m FROM past GROUP BY 1, 2 HAVING count(*) >= 20),
by_zone AS (SELECT p, median(f) AS f, median(m) AS m FROM past GROUP BY 1 HAVING count(*) >= 20),
every AS (SELECT median(f) AS f, median(m) AS m FROM past)
SELECT t.trip_id, coalesce(a.f, b.f, c.f, every.f) AS quoted_fare, coalesce(a.m, b.m, c.m, every.m) AS quoted_minutes,
       CASE WHEN a.f IS NOT NULL THEN 'route_hour' WHEN b.f IS NOT NULL THEN 'route'
            WHEN c.f IS NOT NULL THEN 'pickup_zone' ELSE 'all' END AS basis,
       t.f AS fare_amount, t.m AS duration_minutes
FROM trip t CROSS JOIN every
LEFT JOIN by_hour a ON a.p = t.p AND a.d = t.d AND a.h = t.h
LEFT JOIN by_route b ON b.p = t.p AND b.d = t.d
LEFT JOIN by_zone c ON c.p = t.p
WHERE t.t >= TIMESTAMP '2022-03-01'
"""
