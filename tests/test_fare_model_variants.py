"""Fare models on several features, per rate code and without record ids; zone reports and CSV exports."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tripfare.operators import demand
from tripfare.operators.outliers import inside_group_fences, quartiles
from tripfare.operators.regression import fit_with_mllib
from tripfare.plans import jobs
from tripfare.schema import CLEANED_SCHEMA
from tripfare.sources.sinks import read_csv
from tripfare.sources.trips import read_keyless_trips, table_path


def test_one_feature_gives_the_standard_model(spark, sf0001):
    standard = jobs.train_fare_model(spark, sf0001).first()
    (row,) = jobs.fare_model_several_features(spark, sf0001, ["trip_distance"]).collect()
    for name in ("coefficient", "intercept", "train_rows", "test_rows", "rmse", "r2"):
        assert row[name] == pytest.approx(standard[name], rel=1e-6)
    by_code = {r["RatecodeID"]: r for r in jobs.fare_model_by_rate_code(spark, sf0001).collect()}
    for name in ("coefficient", "intercept", "train_rows", "test_rows", "rmse", "r2"):
        assert by_code[1.0][name] == pytest.approx(standard[name], rel=1e-6)
    assert by_code[2.0]["coefficient"] in (0.0, None)
    for row in by_code.values():
        assert (row["coefficient"] is None) or row["train_rows"] >= 30


def test_group_fences_do_not_shuffle_rows_by_group(spark):
    """Most trips have one rate code, so a join by shuffle would bring nearly all of them to one task."""
    df = spark.createDataFrame([(i % 2, float(i)) for i in range(40)] + [(1, 1e6)], "code int, v double")
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        kept = inside_group_fences(df, "code", "v")
        assert sorted(r.v for r in kept.collect()) == [float(i) for i in range(40)]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()
    finally:
        spark.conf.set(key, old)


def test_exact_quartiles_equal_sorted_ranks(spark):
    values = np.random.default_rng(5).lognormal(size=40_000).round(3).tolist() + [0.0] * 9_000
    found = quartiles(spark.createDataFrame([(v,) for v in values], "v double"), "v", exact=True)
    ranked = sorted(values)
    assert found == (len(values), *(ranked[math.ceil(p * len(values)) - 1] for p in (0.25, 0.75)))


def test_trips_without_ids_keep_equal_records_together(spark, odd):
    roles = jobs.fare_model_keyless_trips(spark, odd).persist()
    outliers = roles.where("role = 'outlier'").count()
    assert roles.count() - outliers == jobs.remove_outliers(spark, odd).count()
    kept = roles.count() - outliers
    assert abs(roles.where("role = 'test'").count() / kept - 0.2) < 5 * math.sqrt(0.16 / kept) + 0.01
    raw = read_keyless_trips(spark, table_path(odd, "trips"))
    assert raw.select("trip_id").distinct().count() == raw.drop("trip_id").distinct().count()
    again = jobs.fare_model_keyless_trips(spark, odd)
    assert again.exceptAll(roles).isEmpty()


HOUR = datetime(2022, 3, 25, 5)


def test_zone_taxi_balance_counts_each_trip_once(spark):
    trip = (1, HOUR + timedelta(minutes=5), HOUR + timedelta(minutes=70), 10, 20)
    back = (2, HOUR + timedelta(minutes=65), HOUR + timedelta(minutes=50), 20, 20)  # ends before it starts
    columns = "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long"
    got = {tuple(r) for r in demand.zone_taxi_balance(spark.createDataFrame([trip, trip, back], columns)).collect()}
    later = HOUR + timedelta(hours=1)
    assert got == {(10, HOUR, 1, 0, -1, -1), (20, HOUR, 0, 1, 1, 1), (20, later, 1, 1, 0, 1)}


def test_zone_demand_forecast_equals_brute_force(spark, sf0001):
    cleaned = jobs.clean_trips(spark, sf0001)
    first, weeks = datetime(2022, 3, 25), 4
    counts = defaultdict(Counter)
    for zone, pickup in cleaned.select("PULocationID", "tpep_pickup_datetime").collect():
        counts[zone][pickup.replace(minute=0, second=0, microsecond=0)] += 1
    expected = {}
    for zone, hours in counts.items():
        if any(first - timedelta(weeks=weeks) <= h < first for h in hours):
            for i in range(168):
                at = first + timedelta(hours=i)
                expected[zone, at] = (sum(hours[at - timedelta(weeks=w)] for w in range(1, weeks + 1)) / weeks, hours[at])
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.zone_demand_forecast(spark, sf0001).collect()}
    assert got == expected


def test_zone_medians_and_routes(spark):
    rows = [(1, 5, 3.0), (1, 5, 4.0), (1, 6, 9.0), (1, 6, 9.0), (2, 5, 7.5)]
    trips = spark.createDataFrame(rows, "PULocationID long, DOLocationID long, fare_amount double")
    assert {tuple(r) for r in demand.median_fare_by_zone(trips).collect()} == {(1, 4, 4.0), (2, 1, 7.5)}
    assert {tuple(r) for r in demand.fare_distribution_by_zone(trips).collect()} == {(1, 4, 3.0, 4.0, 9.0, 6.25), (2, 1, 7.5, 7.5, 7.5, 7.5)}
    assert {tuple(r) for r in demand.distinct_routes(trips).collect()} == {(1, 2), (2, 1), (None, 3)}


def test_exports_go_to_the_chosen_folder(spark, sf0001, tmp_path):
    cleaned, predictions = str(tmp_path / "cleaned"), str(tmp_path / "predictions")
    jobs.export_cleaned_csv(spark, sf0001, limit=7, path=cleaned)
    assert read_csv(spark, cleaned, CLEANED_SCHEMA).count() == 7
    expected = jobs.export_predictions_csv(spark, sf0001, path=predictions).select("fare_amount", "prediction").collect()
    found = spark.read.csv(predictions, header=True, schema="fare_amount double, prediction double").collect()
    assert sorted(found) == sorted(expected)
