"""Whether retraining the fare model every week beats keeping the first one."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.operators import regression as reg
from tripfare.operators.outliers import group_fences
from tripfare.operators.sampling import FOLDS, split_fold
from tripfare.plans.fare_model import standard_rate_segment
from tripfare.schema import DISTANCE, FARE, PICKUP
from tripfare.session import run_dir
from tripfare.sources.sinks import write_and_read_table


def _inside_week_fences(rows: DataFrame, column: str, weeks: int) -> Column:
    """Whether a row lies inside the fences of its week's training rows; NULL in weeks without any."""
    found = {f["week"]: f for f in group_fences(rows.where("role = 'train'"), "week", column).collect()}

    def of_week(side: str) -> Column:
        return F.array(*[F.lit(found[w][side] if w in found else None).cast("double") for w in range(weeks)])[F.col("week")]

    return F.col(column).between(of_week("lower"), of_week("upper"))


def _rmse(m: reg.Moments, line: tuple[float, float] | None) -> float | None:
    return math.sqrt(reg.line_mse(m, *line)) if line and m.n else None


def fare_model_backtest(cleaned: DataFrame, first_week: str, test_weeks: int, train_weeks: int) -> DataFrame:
    """One row per week from ``first_week``: the line trained on the ``train_weeks`` before, scored on the week.

    ``kept_rmse`` scores the first week's line on the same rows. Training rows
    are trimmed by their own fences, test rows by those too. A week with an empty
    fold has no line; values that lack a line or rows are NULL.

    A trip serves as a training row for several weeks. All weeks are trimmed and
    summarised together: two fences a week and at most four rows of moments a
    week reach the driver.
    """
    spark = cleaned.sparkSession
    week = F.floor(F.datediff(F.to_date(PICKUP), F.lit(first_week).cast("date")) / 7).cast("int")
    trips = standard_rate_segment(cleaned).select("trip_id", DISTANCE, FARE, week.alias("own_week"))
    trips = trips.where(F.col("own_week").between(-train_weeks, test_weeks - 1))
    trips = write_and_read_table(trips, run_dir(spark, "backtest_rows"))

    weeks = F.sequence(F.greatest("own_week", F.lit(0)), F.least(F.col("own_week") + train_weeks, F.lit(test_weeks - 1)))
    role = F.when(F.col("week") == F.col("own_week"), "test").otherwise("train")
    rows = trips.withColumn("week", F.explode(weeks)).withColumn("role", role)
    for column in (FARE, DISTANCE):
        rows = rows.where(_inside_week_fences(rows, column, test_weeks))
    moments = rows.groupBy("week", "role", split_fold(F.col("role")).alias("fold")).agg(*reg.moment_columns()).collect()

    by_part = {(m["week"], m["role"], m["fold"]): reg.moments_from_row(m) for m in moments}
    results, first_line = [], None
    for w in range(test_weeks):
        folds = [by_part.get((w, "train", f), reg.Moments.empty()) for f in range(FOLDS)]
        train = reg.Moments.empty()
        for fold in folds:
            train = train.merge(fold)
        best = next((s for s in reg.cross_validate(folds, reg.parameter_grid()) if s.is_best), None) if all(f.n for f in folds) else None
        line = reg.elastic_net_line(train, best.reg_param, best.elastic_net_param) if best else None
        first_line = line if w == 0 else first_line
        test = by_part.get((w, "test", None), reg.Moments.empty())
        rmse = _rmse(test, line)
        r2 = 1 - rmse**2 / test.var_y if rmse is not None and test.syy > 0 else None
        start = date.fromisoformat(first_week) + timedelta(weeks=w)
        results.append((start, train.n, *(line or (None, None)), test.n, rmse, r2, _rmse(test, first_line)))
    return spark.createDataFrame(
        results,
        "week_start date, train_rows bigint, coefficient double, intercept double, test_rows bigint, rmse double, r2 double, kept_rmse double",
    )
