"""Bands, grids, samples and range reports over cleaned trips against NumPy and plain counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tripfare.operators.bootstrap import bootstrap_band
from tripfare.operators.histogram import grid_counts
from tripfare.operators.sampling import balanced_sample
from tripfare.plans import jobs


def test_bootstrap_band_agrees_with_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.gamma(2, 2, 3000), 1)
    y = np.round(3 + 2.5 * x + rng.normal(0, 0.3 + x), 1)  # fares scatter more on long trips
    points = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "trip_distance double, fare_amount double")
    rows = bootstrap_band(points, points=20, resamples=1000).toPandas()
    lines = []
    for _ in range(1500):
        drawn = rng.integers(0, len(x), len(x))
        slope, middle = np.polyfit(x[drawn], y[drawn], 1)
        lines.append(middle + slope * rows.trip_distance)
    lower, upper = np.percentile(lines, [2.5, 97.5], axis=0)
    assert np.abs(rows.lower - lower).max() < ((upper - lower) / 6).max()
    assert np.abs(rows.upper - upper).max() < ((upper - lower) / 6).max()
    shuffled = bootstrap_band(points.repartition(5), points=20, resamples=1000).toPandas()
    np.testing.assert_allclose(shuffled, rows, atol=1e-9)
    assert bootstrap_band(points.limit(2)).isEmpty()


def test_grid_counts_equal_histogram2d(spark):
    rng = np.random.default_rng(6)
    x, y = rng.uniform(0, 50, 5000), np.append(rng.uniform(0, 100, 4999), 100.0)
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    found = {(r.x_bin, r.y_bin): r.trip_count for r in grid_counts(rows, "x", "y", 50.0, 100.0, 50).collect()}
    expected = np.histogram2d(x, y, bins=50, range=[[0, 50], [0, 100]])[0]
    assert found == {(i, j): expected[i, j] for i in range(50) for j in range(50)}


def test_balanced_sample_has_the_same_size_everywhere(spark):
    sizes = {1: 3, 2: 40, 3: 5000}
    rows = spark.createDataFrame([(g * 10_000 + i, g) for g, n in sizes.items() for i in range(n)], "trip_id long, zone long")
    drawn = balanced_sample(rows, "zone", 40).collect()
    assert Counter(r.zone for r in drawn) == {g: min(n, 40) for g, n in sizes.items()}
    assert all(r.weight == sizes[r.zone] / min(sizes[r.zone], 40) for r in drawn)
    assert sorted(drawn) == sorted(balanced_sample(rows.repartition(7), "zone", 40).collect())


def test_jobs_read_a_stored_cleaned_table_instead_of_trips(spark, odd, tmp_path):
    jobs.clean_trips(spark, odd, path=f"{tmp_path}/cleaned_trips.parquet")  # the folder has no raw trips
    for job in (jobs.hourly_demand, jobs.fare_histogram, jobs.train_fare_model):
        assert job(spark, str(tmp_path)).collect() == job(spark, odd).collect()
