"""Plain DuckDB SQL statements of the fare-model queries, for checking them.

They restate the model from its definition, row by row: exact sequential
fences, the md5 split and folds, the elastic-net closed form fitted on the
training rows of the other folds, and RMSE computed directly from the
held-out rows (not from moments), so they are an independent check of the
moment-based Spark plan.
"""

from __future__ import annotations

from itertools import product

from tripfare.operators.cleaning_sql import CLEAN_TRIPS_SQL
from tripfare.operators.outliers_sql import exact_quartiles_sql as _exact_quartiles
from tripfare.operators.regression import ELASTIC_NET_PARAMS, MAX_ITERS, REG_PARAMS


def _md5_prefix(purpose: str) -> str:
    return f"CAST('0x' || substr(md5('{purpose}:42:' || CAST(trip_id AS VARCHAR)), 1, 8) AS BIGINT)"


_GRID = ", ".join(
    f"({i}, {lam}, {alpha}, {iters})"
    for i, (lam, alpha, iters) in enumerate(product(REG_PARAMS, ELASTIC_NET_PARAMS, MAX_ITERS), start=1)
)


def _line(lam: str, alpha: str) -> str:
    """Coefficient of the penalised line from columns n, mx, my, vx, vy, cv."""
    return f"""CASE WHEN vx = 0 OR vy = 0 THEN 0.0
        ELSE sign(cv / sqrt(vx * vy)) * greatest(abs(cv / sqrt(vx * vy)) - {alpha} * {lam} / sqrt(vy), 0)
             / (1 + (1 - {alpha}) * {lam} / sqrt(vy)) * sqrt(vy) / sqrt(vx) END"""


# Common table expressions: cleaned trips, segment, fences, trimmed rows, split.
_BASE = f"""WITH clean AS ({CLEAN_TRIPS_SQL}),
seg AS (SELECT * FROM clean WHERE RatecodeID = 1),
f1 AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
       FROM {_exact_quartiles("seg", "fare_amount")} WHERE m > 0),
seg2 AS (SELECT seg.* FROM seg, f1 WHERE fare_amount BETWEEN f1.lower AND f1.upper),
f2 AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
       FROM {_exact_quartiles("seg2", "trip_distance")} WHERE m > 0),
trimmed AS (SELECT seg2.* FROM seg2, f2 WHERE trip_distance BETWEEN f2.lower AND f2.upper),
split AS (
  SELECT trip_id, trip_distance, fare_amount,
         CASE WHEN {_md5_prefix("split")} / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side,
         CASE WHEN {_md5_prefix("split")} / 4294967296.0 < 0.8
              THEN CAST({_md5_prefix("fold")} % 3 AS INTEGER) END AS fold
  FROM trimmed),
grid AS (SELECT * FROM (VALUES {_GRID}) g(candidate, reg_param, elastic_net_param, max_iter)),
folds AS (SELECT * FROM (VALUES (0), (1), (2)) f(fold)),
fold_train AS (
  SELECT f.fold, count(*) AS n, avg(s.trip_distance) AS mx, avg(s.fare_amount) AS my,
         var_pop(s.trip_distance) AS vx, var_pop(s.fare_amount) AS vy,
         covar_pop(s.trip_distance, s.fare_amount) AS cv
  FROM folds f JOIN split s ON s.side = 'train' AND s.fold <> f.fold GROUP BY f.fold),
fold_fits AS (
  SELECT g.*, t.fold, {_line("g.reg_param", "g.elastic_net_param")} AS coef, t.mx, t.my
  FROM grid g, fold_train t),
fold_rmse AS (
  SELECT ff.candidate, ff.fold,
         sqrt(avg(power(s.fare_amount - (ff.my - ff.coef * ff.mx + ff.coef * s.trip_distance), 2))) AS rmse
  FROM fold_fits ff JOIN split s ON s.side = 'train' AND s.fold = ff.fold
  GROUP BY ff.candidate, ff.fold),
scores AS (
  SELECT g.candidate, g.reg_param, g.elastic_net_param, CAST(g.max_iter AS INTEGER) AS max_iter,
         max(rmse) FILTER (WHERE fold = 0) AS rmse_fold0,
         max(rmse) FILTER (WHERE fold = 1) AS rmse_fold1,
         max(rmse) FILTER (WHERE fold = 2) AS rmse_fold2
  FROM grid g JOIN fold_rmse r ON r.candidate = g.candidate
  GROUP BY g.candidate, g.reg_param, g.elastic_net_param, g.max_iter),
ranked AS (
  SELECT *, (rmse_fold0 + rmse_fold1 + rmse_fold2) / 3 AS mean_rmse,
         row_number() OVER (ORDER BY (rmse_fold0 + rmse_fold1 + rmse_fold2) / 3, candidate) = 1 AS is_best
  FROM scores),
all_train AS (
  SELECT count(*) AS n, avg(trip_distance) AS mx, avg(fare_amount) AS my,
         var_pop(trip_distance) AS vx, var_pop(fare_amount) AS vy,
         covar_pop(trip_distance, fare_amount) AS cv
  FROM split WHERE side = 'train'),
best AS (
  SELECT r.reg_param, r.elastic_net_param, r.max_iter,
         {_line("r.reg_param", "r.elastic_net_param")} AS coefficient, a.mx, a.my, a.n
  FROM ranked r, all_train a WHERE r.is_best),
model AS (SELECT reg_param, elastic_net_param, max_iter, coefficient, my - coefficient * mx AS intercept, n FROM best),
preds AS (
  SELECT s.trip_id, s.trip_distance, s.fare_amount, m.intercept + m.coefficient * s.trip_distance AS prediction
  FROM split s, model m WHERE s.side = 'test'),
metrics AS (
  SELECT count(*) AS n, sqrt(avg(power(fare_amount - prediction, 2))) AS rmse,
         CASE WHEN var_pop(fare_amount) = 0 THEN NULL
              ELSE 1 - avg(power(fare_amount - prediction, 2)) / var_pop(fare_amount) END AS r2
  FROM preds)
"""

REMOVE_OUTLIERS_SQL = f"{_BASE} SELECT * FROM trimmed"

TRAIN_TEST_SPLIT_SQL = f"{_BASE} SELECT trip_id, trip_distance, fare_amount, side, fold FROM split"

FIT_ELASTIC_NET_SQL = f"""{_BASE}
SELECT a.n, CAST(0.001 AS DOUBLE) AS reg_param, CAST(0.0 AS DOUBLE) AS elastic_net_param, {_line("0.001", "0.0")} AS coefficient,
       a.my - ({_line("0.001", "0.0")}) * a.mx AS intercept
FROM all_train a
"""

CV_SCORES_SQL = f"""{_BASE}
SELECT CAST(candidate AS INTEGER) AS candidate, CAST(reg_param AS DOUBLE) AS reg_param,
       CAST(elastic_net_param AS DOUBLE) AS elastic_net_param, max_iter,
       rmse_fold0, rmse_fold1, rmse_fold2, mean_rmse, is_best
FROM ranked ORDER BY candidate
"""

TRAIN_FARE_MODEL_SQL = f"""{_BASE}
SELECT (SELECT count(*) FROM seg) AS segment_rows, (SELECT count(*) FROM trimmed) AS trimmed_rows,
       (SELECT count(*) FROM split WHERE side = 'train') AS train_rows,
       (SELECT count(*) FROM split WHERE side = 'test') AS test_rows,
       CAST(m.reg_param AS DOUBLE) AS reg_param, CAST(m.elastic_net_param AS DOUBLE) AS elastic_net_param,
       m.max_iter, m.coefficient, m.intercept, x.rmse, x.r2
FROM model m, metrics x
"""

PREDICT_FARES_SQL = f"{_BASE} SELECT * FROM preds"

REGRESSION_METRICS_SQL = f"{_BASE} SELECT * FROM metrics"

_VERDICT = "CASE WHEN r2 >= 0.7 THEN 'good' WHEN r2 >= 0.5 THEN 'acceptable' ELSE 'poor' END"

FIT_VERDICT_SQL = f"{_BASE} SELECT r2, 100 * r2 AS explained_pct, {_VERDICT} AS verdict FROM metrics"

EVALUATION_REPORT_SQL = f"{_BASE} SELECT rmse, r2, 100 * r2 AS explained_pct, {_VERDICT} AS verdict FROM metrics"

PREDICTION_EXTENT_SQL = f"""{_BASE}
SELECT least(min(fare_amount), min(prediction)) AS low, greatest(max(fare_amount), max(prediction)) AS high FROM preds
"""

EXPORT_PREDICTIONS_CSV_SQL = f"{_BASE} SELECT trip_id, fare_amount, prediction FROM preds ORDER BY trip_id LIMIT 20"

SCORE_TRIPS_SQL = f"""{_BASE}
SELECT s.trip_id, s.trip_distance, s.fare_amount, m.intercept + m.coefficient * s.trip_distance AS prediction,
       s.fare_amount - (m.intercept + m.coefficient * s.trip_distance) AS residual
FROM seg s, model m
"""

RESIDUAL_HISTOGRAM_SQL = f"""{_BASE},
v AS (SELECT fare_amount - prediction AS x FROM preds),
s AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
p AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)
               / 20.0 AS w
      FROM s WHERE lo0 IS NOT NULL),
g AS (SELECT x, lo, w, greatest(least(CAST(floor((x - lo) / w) AS BIGINT), 19), 0) AS k FROM v, p),
b AS (SELECT CASE WHEN x < lo + k * w AND k > 0 THEN k - 1
                  WHEN x >= lo + (k + 1) * w AND k < 19 THEN k + 1 ELSE k END AS bin FROM g)
SELECT CAST(i.range AS INTEGER) AS bin, p.lo + i.range * p.w AS lower, p.lo + (i.range + 1) * p.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = i.range) AS residual_count
FROM range(20) i, p ORDER BY bin
"""

RESIDUAL_DENSITY_SQL = f"""{_BASE},
v AS (SELECT fare_amount - prediction AS x FROM preds),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
k AS (SELECT n, lo, hi, sd * power(n, -0.2) AS b FROM s WHERE sd > 0),
pts AS (SELECT CAST(i.range AS INTEGER) AS point, lo + i.range * (hi - lo) / 199.0 AS g, n, b, lo, hi
        FROM range(200) i, k),
d AS (SELECT pts.point, pts.g, sum(exp(-0.5 * power((pts.g - v.x) / pts.b, 2)))
               / (max(pts.n) * max(pts.b) * sqrt(2 * pi())) AS density,
             max(pts.n) AS n, max(pts.hi) - max(pts.lo) AS span
      FROM pts, v GROUP BY pts.point, pts.g)
SELECT point, g AS residual, density, density * n * span / 20 AS scaled_count FROM d ORDER BY point
"""
