"""Hand-made edge cases for each operator."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripfare.functions.columns import day_of_week, duration_minutes, truncate_to_int
from tripfare.functions.grading import fit_verdict
from tripfare.operators.cleaning import apply_fill_values, compute_fill_values, keep_valid
from tripfare.operators.histogram import equal_width_histogram
from tripfare.operators.outliers import apply_fences, sequential_fences
from tripfare.operators.regression import Moments, elastic_net_line, line_mse, regression_metrics
from tripfare.operators.stats import central_tendency, line_fit, plausible_trip


def test_duration_cuts_each_time_to_whole_seconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1, 0, 0, 0, 900000), dt.datetime(2022, 1, 1, 0, 0, 1, 100000))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    assert df.select(duration_minutes("s", "e")).first()[0] == pytest.approx(1 / 60)


def test_duration_is_wall_clock_across_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2022, 3, 13, 1, 50), dt.datetime(2022, 3, 13, 3, 10))], "s timestamp_ntz, e timestamp_ntz"
        )
        assert df.select(duration_minutes("s", "e")).first()[0] == 80
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_weekday_one_is_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 12, 0),)], "ts timestamp_ntz")
    assert df.select(day_of_week("ts")).first()[0] == 1


def test_passenger_count_truncates_and_nulls_bad_values(spark):
    df = spark.createDataFrame([(2.9,), (float("nan"),), (1e20,), (-2.9,), (None,)], "v double")
    assert [r[0] for r in df.select(truncate_to_int("v")).collect()] == [2, None, None, -2, None]


def _raw(spark, fares, distances):
    rows = [
        (i, dt.datetime(2022, 1, 1, 1), dt.datetime(2022, 1, 1, 2), 1, 1, f, d)
        for i, (f, d) in enumerate(zip(fares, distances))
    ]
    schema = (
        "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID bigint, DOLocationID bigint, fare_amount double, trip_distance double"
    )
    return spark.createDataFrame(rows, schema)


def test_keep_rule_drops_zero_negative_null_and_nan(spark):
    values = [1.0, 0.0, -1.0, None, float("nan")]
    by_fare = keep_valid(_raw(spark, values, [1.0] * 5)).select("fare_amount").collect()
    by_distance = keep_valid(_raw(spark, [1.0] * 5, values)).select("trip_distance").collect()
    assert [r[0] for r in by_fare] == [1.0]
    assert [r[0] for r in by_distance] == [1.0]


def test_plausible_box_closes_only_the_fare_top(spark):
    df = spark.createDataFrame([(100.0, 49.99), (100.0, 50.0), (0.0, 1.0)], "fare_amount double, trip_distance double")
    assert df.where(plausible_trip()).count() == 1


def test_mode_ignores_null_and_takes_smallest_on_ties(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (1.0,), (1.0,), (None,), (None,), (None,)], "RatecodeID double")
    df = df.withColumns({"payment_type": F.lit(1).cast("bigint"), "passenger_count": F.lit(1.0)})
    assert compute_fill_values(df)["RatecodeID"] == 1.0


def test_mean_fill_truncates_into_int_and_replaces_nan(spark):
    ints = spark.createDataFrame([(2,), (3,), (None,)], "v int")
    assert [r[0] for r in apply_fill_values(ints, {"v": 2.5}).collect()] == [2, 3, 2]
    doubles = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in apply_fill_values(doubles, {"v": 2.0}).collect()] == [1.0, 3.0, 2.0, 2.0]


def test_column_without_values_is_left_alone(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    out = apply_fill_values(df, {"v": None}).collect()
    assert out[0][0] is None and math.isnan(out[1][0])


def test_exact_fences_remove_only_the_far_value(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 6, 12, 13)], "v double")
    fences = sequential_fences(df, columns=("v",), exact=True)
    assert (fences[0].lower, fences[0].upper) == (-4.0, 12.0)
    assert sorted(r[0] for r in apply_fences(df, fences).collect()) == [1, 2, 3, 4, 5, 6, 12]


def test_fences_of_empty_input_are_empty(spark):
    df = spark.createDataFrame([], "fare_amount double, trip_distance double")
    assert sequential_fences(df) == []


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "trip_distance double, fare_amount double")
    row = line_fit(df).first()
    assert row["n"] == 2 and row["r"] is None and row["slope"] is None


def test_histogram_of_a_constant_widens_by_half(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = equal_width_histogram(df, "v", bins=2).collect()
    assert [(r.lower, r.upper, r.trip_count) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_histogram_of_nothing_has_no_rows(spark):
    assert equal_width_histogram(spark.createDataFrame([], "v double"), "v").count() == 0


def test_central_tendency_median_interpolates_and_mode_is_smallest(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 3, 3, 10)], "fare_amount double")
    row = central_tendency(df).first()
    assert (row.n, row.median_fare, row.mode_fare) == (6, 2.5, 2.0)
    empty = central_tendency(df.where("false")).first()
    assert empty.n == 0 and empty.mean_fare is None and empty.median_fare is None and empty.mode_fare is None


def _moments(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    return Moments(
        n,
        mx,
        my,
        sum((x - mx) ** 2 for x in xs),
        sum((y - my) ** 2 for y in ys),
        sum((x - mx) * (y - my) for x, y in zip(xs, ys)),
    )


def test_elastic_net_closed_form_known_values():
    m = _moments([1, 2, 3, 4], [5, 8, 10, 13])
    assert elastic_net_line(m, 0.0, 0.0) == pytest.approx((2.6, 2.5))
    assert math.sqrt(line_mse(m, 2.6, 2.5)) == pytest.approx(0.223607, abs=1e-6)
    slopes = [elastic_net_line(m, 0.1, a)[0] for a in (0.0, 0.5, 1.0)]
    assert slopes == pytest.approx([2.513778, 2.512195, 2.510557], abs=1e-6)


def test_elastic_net_closed_form_matches_mllib(spark):
    from tripfare.operators.regression import fit_with_mllib

    xs = [0.5, 1.2, 2.0, 2.7, 3.1, 4.8, 6.0, 7.5, 9.1, 12.0]
    ys = [4.0, 6.5, 8.0, 9.5, 10.0, 14.5, 17.0, 21.0, 24.5, 33.0]
    df = spark.createDataFrame(list(zip(xs, ys)), "trip_distance double, fare_amount double")
    m = _moments(xs, ys)
    for lam, alpha in [(0.001, 0.0), (0.1, 0.5), (0.1, 1.0), (1.0, 0.5)]:
        model = fit_with_mllib(df, reg_param=lam, elastic_net_param=alpha, max_iter=200)
        coef, intercept = elastic_net_line(m, lam, alpha)
        assert coef == pytest.approx(model.coefficients[0], abs=1e-6)
        assert intercept == pytest.approx(model.intercept, abs=1e-6)


def test_moments_merge_equals_moments_of_union():
    a = _moments([1, 2, 3], [2, 4, 7])
    b = _moments([10, 11], [20, 19])
    both = _moments([1, 2, 3, 10, 11], [2, 4, 7, 20, 19])
    merged = a.merge(b)
    for field in ("n", "mean_x", "mean_y", "sxx", "syy", "sxy"):
        assert getattr(merged, field) == pytest.approx(getattr(both, field))


def test_metrics_of_identical_labels_have_no_r2(spark):
    df = spark.createDataFrame([(2.5, 3.1502071026282144)] * 20, "fare_amount double, prediction double")
    row = regression_metrics(df).first()
    assert row.n == 20 and row.rmse == pytest.approx(0.650207, abs=1e-6) and row.r2 is None


def test_metrics_of_no_rows_are_null(spark):
    row = regression_metrics(spark.createDataFrame([], "fare_amount double, prediction double")).first()
    assert row.n == 0 and row.rmse is None and row.r2 is None


def test_verdict_boundaries_and_missing_values(spark):
    df = spark.createDataFrame([(0.7,), (0.5,), (0.49,), (float("nan"),), (None,)], "r2 double")
    got = [r[0] for r in df.select(fit_verdict("r2")).collect()]
    assert got == ["good", "acceptable", "poor", "poor", "poor"]


def test_command_line_lists_the_jobs(capsys):
    from tripfare.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "hourly_demand" in listed and "incremental_clean_trips" in listed


def test_schema_tree_names_every_column(spark):
    from tripfare.operators.quality import schema_tree

    df = spark.createDataFrame([(1, 2.0)], "trip_id bigint, fare_amount double")
    tree = schema_tree(df)
    assert tree.startswith("root") and "trip_id: long" in tree and "fare_amount: double" in tree
