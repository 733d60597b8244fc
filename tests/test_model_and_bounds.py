"""The fare model, sampled and approximate queries, sinks and input checks on real tables.

Results without a single exact answer are checked against brute-force
versions (MLlib fits, NumPy sums) or against their stated error bounds.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripfare.operators import demand, diagnostics
from tripfare.operators import regression as reg
from tripfare.operators.cleaning import MissingColumnsError, clean_trips
from tripfare.operators.histogram import equal_width_histogram
from tripfare.operators.outliers import sequential_fences
from tripfare.operators.sampling import key_sample
from tripfare.plans import jobs
from tripfare.plans.fare_model import train_fare_model
from tripfare.schema import CLEANED_SCHEMA
from tripfare.sources.sinks import read_csv, write_csv
from tripfare.sources.trips import SchemaMismatchError, read_trips, table_path


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return clean_trips(read_trips(spark, table_path(sf001, "trips"))).persist()


@pytest.fixture(scope="module")
def model(cleaned):
    return train_fare_model(cleaned)


def test_split_is_disjoint_exhaustive_and_keeps_copies_together(model):
    split = model.split
    assert split.count() == model.trimmed_rows == model.train_rows + model.test_rows
    per_id = split.groupBy("trip_id").agg(
        F.countDistinct("side").alias("sides"), F.countDistinct(F.coalesce("fold", F.lit(-1))).alias("folds")
    )
    assert per_id.where("sides > 1 or folds > 1").count() == 0
    assert split.where("side = 'test' and fold is not null").count() == 0
    assert {r[0] for r in split.where("side = 'train'").select("fold").distinct().collect()} == {0, 1, 2}
    share = model.train_rows / model.trimmed_rows
    assert abs(share - 0.8) < 4 * math.sqrt(0.16 / model.trimmed_rows)


def test_cross_validation_scores_match_mllib_fold_fits(model):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler

    train = model.train.persist()
    for cand in (model.scores[0], model.scores[9], model.scores[17]):
        for f in range(3):
            fitted = reg.fit_with_mllib(
                train.where(F.col("fold") != f),
                reg_param=cand.reg_param,
                elastic_net_param=cand.elastic_net_param,
                max_iter=cand.max_iter,
            )
            held = VectorAssembler(inputCols=["trip_distance"], outputCol="features").transform(
                train.where(F.col("fold") == f)
            )
            rmse = RegressionEvaluator(labelCol="fare_amount", metricName="rmse").evaluate(fitted.transform(held))
            assert cand.fold_rmse[f] == pytest.approx(rmse, rel=1e-6)
    train.unpersist()


def test_refit_matches_mllib_and_best_is_lowest(model):
    best = model.best
    assert best is not None and best.is_best
    assert best.mean_rmse == min(s.mean_rmse for s in model.scores)
    fitted = reg.fit_with_mllib(model.train, reg_param=best.reg_param, elastic_net_param=best.elastic_net_param)
    assert model.coefficient == pytest.approx(fitted.coefficients[0], rel=1e-6)
    assert model.intercept == pytest.approx(fitted.intercept, rel=1e-6)


def test_metrics_match_mllib_evaluator(model):
    from pyspark.ml.evaluation import RegressionEvaluator

    preds = model.predictions()
    row = reg.regression_metrics(preds).first()
    assert row.n == model.test_rows
    for metric, value in (("rmse", row.rmse), ("r2", row.r2)):
        ev = RegressionEvaluator(labelCol="fare_amount", predictionCol="prediction", metricName=metric)
        assert value == pytest.approx(ev.evaluate(preds), rel=1e-9)


def test_sketched_fences_are_within_their_rank_error(cleaned):
    segment = cleaned.where("RatecodeID = 1")
    rows = segment
    for fence in sequential_fences(segment, exact=False):
        values = np.sort(np.array([r[0] for r in rows.select(fence.column_name).collect()]))
        m = len(values)
        for p, q in ((0.25, fence.q1), (0.75, fence.q3)):
            lo = np.searchsorted(values, q, side="left")
            hi = np.searchsorted(values, q, side="right")
            assert q in values
            assert lo - 0.01 * m <= p * m <= hi + 0.01 * m
        rows = rows.where(F.col(fence.column_name).between(fence.lower, fence.upper))


def test_residual_histogram_and_density_cover_all_test_rows(model):
    preds = model.predictions()
    hist = diagnostics.residual_histogram(preds).collect()
    assert len(hist) == 20 and sum(r.residual_count for r in hist) == model.test_rows
    res = np.array([r[0] - r[1] for r in preds.select("fare_amount", "prediction").collect()])
    n, sd = len(res), res.std(ddof=1)
    b = sd * n ** -0.2
    dens = diagnostics.residual_density(preds).collect()
    assert len(dens) == 200
    for r in dens[::37]:
        want = np.exp(-0.5 * ((r.residual - res) / b) ** 2).sum() / (n * b * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want, rel=1e-9)
        assert r.scaled_count == pytest.approx(want * n * (res.max() - res.min()) / 20, rel=1e-9)


def test_histogram_matches_numpy(cleaned):
    fares = np.array([r[0] for r in cleaned.select("fare_amount").collect()])
    counts, edges = np.histogram(fares, bins=50)
    rows = equal_width_histogram(cleaned, "fare_amount", 50).collect()
    assert [r.trip_count for r in rows] == counts.tolist()
    assert [r.lower for r in rows] == pytest.approx(edges[:-1].tolist())


def test_key_sample_is_reproducible_within_bound_and_keeps_copies(cleaned):
    n = cleaned.count()
    s1 = key_sample(cleaned, 0.1, 36)
    k = s1.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert sorted(r[0] for r in s1.select("trip_id").collect()) == sorted(
        r[0] for r in key_sample(cleaned.repartition(5), 0.1, 36).select("trip_id").collect()
    )
    copies = cleaned.groupBy("trip_id").count().where("count > 1").select("trip_id")
    kept = s1.join(copies, "trip_id").groupBy("trip_id").count().where("count < 2").count()
    assert kept == 0


def test_approximate_quantiles_are_within_rank_error(cleaned):
    got = {r.pickup_hour: r for r in demand.fare_quantiles_by_hour(cleaned).collect()}
    by_hour = {}
    for h, f in cleaned.select("pickup_hour", "fare_amount").collect():
        by_hour.setdefault(h, []).append(f)
    for h, fares in by_hour.items():
        values = np.sort(np.array(fares))
        m = len(values)
        assert got[h].trip_count == m
        for p, q in ((0.25, got[h].p25), (0.5, got[h].p50), (0.75, got[h].p75), (0.9, got[h].p90)):
            lo = np.searchsorted(values, q, side="left")
            hi = np.searchsorted(values, q, side="right")
            assert lo - 0.01 * m <= p * m <= hi + 0.01 * m


def test_distinct_routes_within_five_percent(cleaned):
    got = {r[0]: r[1] for r in demand.distinct_routes(cleaned).collect()}
    exact = {
        r[0]: r[1]
        for r in cleaned.groupBy("PULocationID").agg(F.countDistinct("DOLocationID")).collect()
    }
    exact[None] = cleaned.select("PULocationID", "DOLocationID").distinct().count()
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_cleaned_csv_round_trip(spark, cleaned, tmp_path):
    out = str(tmp_path / "cleaned_csv")
    write_csv(cleaned, out, limit=1000)
    back = read_csv(spark, out, CLEANED_SCHEMA)
    assert back.count() == 1000
    assert back.exceptAll(cleaned).count() == 0
    with open(next(p for p in (tmp_path / "cleaned_csv").iterdir() if p.name.endswith(".csv"))) as fh:
        header = fh.readline().strip()
        first = fh.readline()
    assert header.split(",") == CLEANED_SCHEMA.fieldNames()
    assert "T" not in first.split(",")[1]


def test_prediction_export_writes_two_columns(spark, sf0001):
    rows = jobs.export_predictions_csv(spark, sf0001)
    got = rows.collect()
    assert rows.columns == ["trip_id", "fare_amount", "prediction"]
    assert len(got) == 20 and [r.trip_id for r in got] == sorted(r.trip_id for r in got)


def test_missing_path_names_it(spark, tmp_path):
    missing = str(tmp_path / "nowhere" / "trips.parquet")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_trips(spark, missing)


def test_missing_or_mistyped_column_is_named(spark, sf0001, tmp_path):
    raw = spark.read.parquet(table_path(sf0001, "trips"))
    bad = str(tmp_path / "bad")
    # made up for the test: a trips table with one column missing and one mistyped
    raw.drop("fare_amount").withColumn("RatecodeID", F.col("RatecodeID").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatchError) as err:
        read_trips(spark, bad)
    assert "fare_amount" in str(err.value) and "RatecodeID" in str(err.value)
    with pytest.raises(MissingColumnsError, match="trip_distance"):
        clean_trips(raw.drop("trip_distance"))


def test_evaluation_report_is_consistent_with_training(spark, sf0001):
    report = jobs.evaluation_report(spark, sf0001).first()
    summary = jobs.train_fare_model(spark, sf0001).first()
    assert report.rmse == pytest.approx(summary.rmse) and report.r2 == pytest.approx(summary.r2)
    assert report.explained_pct == pytest.approx(100 * report.r2)
    assert report.verdict == ("good" if report.r2 >= 0.7 else "acceptable" if report.r2 >= 0.5 else "poor")
    assert summary.segment_rows >= summary.trimmed_rows == summary.train_rows + summary.test_rows



def test_job_parameters_change_the_result(spark, sf0001):
    assert jobs.sample_trips(spark, sf0001, fraction=0.5).count() > jobs.sample_trips(spark, sf0001).count()
    assert jobs.speed_outliers(spark, sf0001, max_mph=20).count() >= jobs.speed_outliers(spark, sf0001).count()
    wide = jobs.out_of_span_trips(spark, sf0001, "2000-01-01 00:00:00", "2030-01-01 00:00:00")
    assert wide.count() == 0


def test_refresh_writes_the_same_tables_as_the_jobs(spark, sf0001, tmp_path):
    from tripfare.plans.refresh import refresh_reports

    out = str(tmp_path / "reports")
    summary = {r.table: r.rows for r in refresh_reports(spark, sf0001, out).collect()}
    assert summary["hourly_demand"] == jobs.hourly_demand(spark, sf0001).count()
    assert summary["fare_histogram"] == 50
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/zone_demand").collect())
    want = sorted(tuple(r) for r in jobs.zone_demand(spark, sf0001).collect())
    assert got == want
    metrics = spark.read.parquet(f"{out}/regression_metrics").first()
    assert metrics.rmse == pytest.approx(jobs.regression_metrics(spark, sf0001).first().rmse)


def test_mllib_cross_validation_agrees_with_the_moment_scores(spark, sf0001):
    small = train_fare_model(clean_trips(read_trips(spark, table_path(sf0001, "trips"))))
    cv = reg.cross_validate_with_mllib(small.train)
    assert cv.avgMetrics == pytest.approx([s.mean_rmse for s in small.scores], rel=1e-6)
    assert cv.bestModel.coefficients[0] == pytest.approx(small.coefficient, rel=1e-6)
    assert cv.bestModel.intercept == pytest.approx(small.intercept, rel=1e-6)
