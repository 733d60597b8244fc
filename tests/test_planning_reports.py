"""Taxis in use, drift and the weekly backtest on small tables and against the single-week functions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripfare.operators import regression as reg
from tripfare.operators.drift import monthly_drift
from tripfare.operators.fleet import quote_table, quote_trips, taxis_in_use
from tripfare.operators.outliers import apply_fences, sequential_fences
from tripfare.operators.sampling import split_fold
from tripfare.plans import jobs
from tripfare.schema import TRIP_SCHEMA


def test_a_trip_that_ends_as_another_begins_does_not_overlap_it(spark):
    day = datetime(2022, 1, 1, 8)
    times = [(1, 0, 30), (1, 0, 30), (2, 30, 90), (3, 45, 60), (4, 50, 50), (5, 0, 1441)]
    rows = [(i, day + timedelta(minutes=a), day + timedelta(minutes=b), float(b - a)) for i, a, b in times]
    trips = spark.createDataFrame(
        rows, "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, duration_minutes double"
    )
    found = [tuple(r) for r in taxis_in_use(trips).orderBy("hour_start").collect()]
    assert found == [(day, 3, 2, 1.25), (day + timedelta(hours=1), 1, 1, 0.5)]
    assert taxis_in_use(trips.limit(0)).isEmpty()


def test_quotes_come_from_the_narrowest_group_with_enough_trips(spark):
    schema = "trip_id long, PULocationID long, DOLocationID long, pickup_hour int, fare_amount double, duration_minutes double"
    past = [(1, 1, 1, 8, 10.0, 5.0), (2, 1, 1, 8, 20.0, 7.0), (3, 1, 1, 9, 30.0, 9.0), (4, 1, 2, 9, 60.0, 9.0), (5, 3, 3, 3, 1.0, 1.0)]
    new = [(11, 1, 1, 8, 0.5, 0.5), (12, 1, 1, 9, 0.5, 0.5), (13, 1, 2, 9, 0.5, 0.5), (14, 3, 3, 3, 0.5, 0.5)]
    past, new = spark.createDataFrame(past, schema), spark.createDataFrame(new, schema)
    found = {r.trip_id: (r.basis, r.quoted_fare) for r in quote_trips(new, quote_table(past), 2).collect()}
    assert found == {11: ("route_hour", 15.0), 12: ("route", 20.0), 13: ("pickup_zone", 25.0), 14: ("all", 20.0)}
    nothing = quote_trips(new, quote_table(past.limit(0)), 2).collect()
    assert {(r.basis, r.quoted_fare) for r in nothing} == {("all", None)}


def test_drift_runs_from_alike_to_apart(spark):
    empty = {f.name: None for f in TRIP_SCHEMA}

    def record(month, **values):
        return tuple((empty | {"tpep_pickup_datetime": datetime(2022, month, 5)} | values).values())

    rows = [record(1, VendorID=v, fare_amount=f, extra=0.0) for v, f in ((1, 1.0), (1, 2.0), (2, 3.0), (2, float("nan")))]
    rows += [record(2, VendorID=1, fare_amount=9.0, extra=-0.0), record(2, VendorID=3, fare_amount=None, extra=0.0)]
    found = {r.column_name: r for r in monthly_drift(spark.createDataFrame(rows, TRIP_SCHEMA), "2022-01-01").collect()}
    assert len(found) == 17 and {r.month for r in found.values()} == {date(2022, 2, 1)}
    assert (found["VendorID"].distance, found["fare_amount"].distance, found["extra"].distance) == (0.5, 1.0, 0.0)
    assert (found["fare_amount"].missing_share, found["fare_amount"].base_missing_share) == (0.5, 0.25)
    assert found["RatecodeID"].distance is None and found["tip_amount"].distance is None
    no_base = monthly_drift(spark.createDataFrame(rows, TRIP_SCHEMA), "2021-01-01").collect()
    assert len(no_base) == 34 and all(r.distance is None and r.base_missing_share is None for r in no_base)


def test_backtest_equals_training_each_week_by_itself(spark, sf0001):
    rows = jobs.fare_model_backtest(spark, sf0001).collect()
    assert [r.week_start for r in rows] == [date(2022, 1, 31) + timedelta(weeks=w) for w in range(9)]
    trips = jobs.clean_trips(spark, sf0001).where("RatecodeID = 1").withColumn("day", F.to_date("tpep_pickup_datetime"))
    first = None
    for row in rows[:3]:
        start, end = row.week_start, row.week_start + timedelta(days=7)
        past = trips.where((F.col("day") >= start - timedelta(days=28)) & (F.col("day") < start))
        fences = sequential_fences(past, exact=True)
        parts = apply_fences(past, fences).groupBy(split_fold(F.lit("train")).alias("fold")).agg(*reg.moment_columns())
        folds = [reg.moments_from_row(m) for m in parts.orderBy("fold").collect()]
        best = next(s for s in reg.cross_validate(folds, reg.parameter_grid()) if s.is_best)
        line = reg.elastic_net_line(folds[0].merge(folds[1]).merge(folds[2]), best.reg_param, best.elastic_net_param)
        first = first or line
        test = apply_fences(trips.where((F.col("day") >= start) & (F.col("day") < end)), fences)
        scores = reg.regression_metrics(test.withColumn("prediction", reg.predict(*line))).first()
        kept = reg.regression_metrics(test.withColumn("prediction", reg.predict(*first))).first()
        assert (row.train_rows, row.test_rows) == (sum(f.n for f in folds), scores.n)
        assert [row.coefficient, row.intercept, row.rmse, row.r2, row.kept_rmse] == pytest.approx([*line, scores.rmse, scores.r2, kept.rmse])


def test_backtest_keeps_weeks_without_trips(spark, sf0001):
    rows = jobs.fare_model_backtest(spark, sf0001, first_week="2030-01-07", test_weeks=2).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, None, None, 0, None, None, None)] * 2
