"""Every exactly-stated query agrees with its plain SQL statement in DuckDB.

Both engines read the same Parquet files; the SQL spells out each query row
by row, so agreement checks the distributed plan against a direct statement.
Runs on the sf0.01 tables and on the small copy with NULLs, NaNs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, rows_of
from tests.duck import run_sql
from tripfare.operators import cleaning_sql, demand_sql, outliers_sql, quality_sql, sampling_sql
from tripfare.plans import fare_model_sql as model_sql
from tripfare.plans import jobs
from tripfare.streaming import jobs as stream_jobs
from tripfare.streaming import streaming_sql

# query job, its SQL, whether row order is part of the result
CASES = {
    "clean_trips": (jobs.clean_trips, cleaning_sql.CLEAN_TRIPS_SQL, False),
    "fill_values": (jobs.fill_values, cleaning_sql.FILL_VALUES_TABLE_SQL, False),
    "quarantine_rejected_trips": (jobs.quarantine_rejected_trips, cleaning_sql.QUARANTINE_SQL, False),
    "clean_stage_counts": (jobs.clean_stage_counts, cleaning_sql.CLEAN_STAGE_COUNTS_SQL, False),
    "trip_time_features": (jobs.trip_time_features, cleaning_sql.TRIP_TIME_FEATURES_SQL, False),
    "preview_cleaned_trips": (jobs.preview_cleaned_trips, cleaning_sql.PREVIEW_CLEANED_TRIPS_SQL, True),
    "hourly_demand": (jobs.hourly_demand, demand_sql.HOURLY_DEMAND_SQL, True),
    "hourly_demand_by_weekday": (jobs.hourly_demand_by_weekday, demand_sql.HOURLY_DEMAND_BY_WEEKDAY_SQL, False),
    "daily_demand": (jobs.daily_demand, demand_sql.DAILY_DEMAND_SQL, False),
    "monthly_summary": (jobs.monthly_summary, demand_sql.MONTHLY_SUMMARY_SQL, False),
    "rolling_7day_demand": (jobs.rolling_7day_demand, demand_sql.ROLLING_7DAY_DEMAND_SQL, False),
    "zone_demand": (jobs.zone_demand, demand_sql.ZONE_DEMAND_SQL, False),
    "surcharge_incidence": (jobs.surcharge_incidence, demand_sql.SURCHARGE_INCIDENCE_SQL, False),
    "top_routes": (jobs.top_routes, demand_sql.TOP_ROUTES_SQL, True),
    "borough_flows": (jobs.borough_flows, demand_sql.BOROUGH_FLOWS_SQL, False),
    "top_pickup_zones_per_hour": (jobs.top_pickup_zones_per_hour, demand_sql.TOP_PICKUP_ZONES_PER_HOUR_SQL, False),
    "zone_hour_demand": (jobs.zone_hour_demand, demand_sql.ZONE_HOUR_DEMAND_SQL, False),
    "airport_trip_summary": (jobs.airport_trip_summary, demand_sql.AIRPORT_TRIP_SUMMARY_SQL, False),
    "fare_by_rate_code": (jobs.fare_by_rate_code, demand_sql.FARE_BY_RATE_CODE_SQL, False),
    "payment_mix": (jobs.payment_mix, demand_sql.PAYMENT_MIX_SQL, False),
    "tip_rate_by_hour": (jobs.tip_rate_by_hour, demand_sql.TIP_RATE_BY_HOUR_SQL, False),
    "fare_per_mile_by_zone": (jobs.fare_per_mile_by_zone, demand_sql.FARE_PER_MILE_BY_ZONE_SQL, False),
    "distance_fare_by_hour": (jobs.distance_fare_by_hour, demand_sql.DISTANCE_FARE_BY_HOUR_SQL, False),
    "fare_distribution_by_zone": (jobs.fare_distribution_by_zone, demand_sql.FARE_DISTRIBUTION_BY_ZONE_SQL, False),
    "fare_histogram": (jobs.fare_histogram, demand_sql.FARE_HISTOGRAM_SQL, True),
    "fare_histogram_0_100": (jobs.fare_histogram_0_100, demand_sql.FARE_HISTOGRAM_0_100_SQL, True),
    "fare_central_tendency": (jobs.fare_central_tendency, demand_sql.FARE_CENTRAL_TENDENCY_SQL, False),
    "distance_fare_relation": (jobs.distance_fare_relation, demand_sql.DISTANCE_FARE_RELATION_SQL, False),
    "distance_fare_band": (jobs.distance_fare_band, demand_sql.DISTANCE_FARE_BAND_SQL, True),
    "outlier_fences_exact": (jobs.outlier_fences_exact, outliers_sql.OUTLIER_FENCES_EXACT_SQL, True),
    "scan_trips": (jobs.scan_trips, quality_sql.SCAN_TRIPS_SQL, False),
    "row_count": (jobs.row_count, quality_sql.ROW_COUNT_SQL, False),
    "preview_trips": (jobs.preview_trips, quality_sql.PREVIEW_TRIPS_SQL, True),
    "code_value_counts": (jobs.code_value_counts, quality_sql.CODE_VALUE_COUNTS_SQL, False),
    "data_quality_report": (jobs.data_quality_report, quality_sql.DATA_QUALITY_REPORT_SQL, False),
    "dedupe_trips": (jobs.dedupe_trips, quality_sql.DEDUPE_TRIPS_SQL, False),
    "duplicate_report": (jobs.duplicate_report, quality_sql.DUPLICATE_REPORT_SQL, False),
    "out_of_span_trips": (jobs.out_of_span_trips, quality_sql.OUT_OF_SPAN_TRIPS_SQL, False),
    "duration_anomalies": (jobs.duration_anomalies, quality_sql.DURATION_ANOMALIES_SQL, False),
    "speed_outliers": (jobs.speed_outliers, quality_sql.SPEED_OUTLIERS_SQL, False),
    "amount_consistency_check": (jobs.amount_consistency_check, quality_sql.AMOUNT_CONSISTENCY_CHECK_SQL, False),
    "unlisted_zone_counts": (jobs.unlisted_zone_counts, quality_sql.UNLISTED_ZONE_COUNTS_SQL, False),
    "remove_outliers": (jobs.remove_outliers, model_sql.REMOVE_OUTLIERS_SQL, False),
    "train_test_split": (jobs.train_test_split, model_sql.TRAIN_TEST_SPLIT_SQL, False),
    "fit_elastic_net": (jobs.fit_elastic_net, model_sql.FIT_ELASTIC_NET_SQL, False),
    "cv_scores": (jobs.cv_scores, model_sql.CV_SCORES_SQL, True),
    "train_fare_model": (jobs.train_fare_model, model_sql.TRAIN_FARE_MODEL_SQL, False),
    "predict_fares": (jobs.predict_fares, model_sql.PREDICT_FARES_SQL, False),
    "regression_metrics": (jobs.regression_metrics, model_sql.REGRESSION_METRICS_SQL, False),
    "fit_verdict": (jobs.fit_verdict, model_sql.FIT_VERDICT_SQL, False),
    "evaluation_report": (jobs.evaluation_report, model_sql.EVALUATION_REPORT_SQL, False),
    "prediction_extent": (jobs.prediction_extent, model_sql.PREDICTION_EXTENT_SQL, False),
    "export_predictions_csv": (jobs.export_predictions_csv, model_sql.EXPORT_PREDICTIONS_CSV_SQL, True),
    "score_trips": (jobs.score_trips, model_sql.SCORE_TRIPS_SQL, False),
    "residual_histogram": (jobs.residual_histogram, model_sql.RESIDUAL_HISTOGRAM_SQL, True),
    "residual_density": (jobs.residual_density, model_sql.RESIDUAL_DENSITY_SQL, True),
    "schema_report": (jobs.schema_report, quality_sql.SCHEMA_REPORT_SQL, True),
    "sample_trips": (jobs.sample_trips, sampling_sql.SAMPLE_TRIPS_SQL, False),
    "distance_fare_points": (jobs.distance_fare_points, sampling_sql.DISTANCE_FARE_POINTS_SQL, False),
    "fare_histogram_sampled": (jobs.fare_histogram_sampled, sampling_sql.FARE_HISTOGRAM_SAMPLED_SQL, True),
    "fare_central_tendency_sampled": (
        jobs.fare_central_tendency_sampled,
        sampling_sql.FARE_CENTRAL_TENDENCY_SAMPLED_SQL,
        False,
    ),
    "distance_fare_trend_sampled": (
        jobs.distance_fare_trend_sampled,
        sampling_sql.DISTANCE_FARE_TREND_SAMPLED_SQL,
        False,
    ),
    "incremental_clean_trips": (stream_jobs.incremental_clean_trips, streaming_sql.INCREMENTAL_CLEAN_TRIPS_SQL, False),
    "upsert_cleaned_trips": (stream_jobs.upsert_cleaned_trips, streaming_sql.UPSERT_CLEANED_TRIPS_SQL, False),
    "hourly_demand_stream": (stream_jobs.hourly_demand_stream, streaming_sql.HOURLY_DEMAND_STREAM_SQL, True),
    "daily_totals_stream": (stream_jobs.daily_totals_stream, streaming_sql.DAILY_TOTALS_STREAM_SQL, False),
    "zone_window_demand_stream": (
        stream_jobs.zone_window_demand_stream,
        streaming_sql.ZONE_WINDOW_DEMAND_STREAM_SQL,
        False,
    ),
    "dedupe_trips_stream": (stream_jobs.dedupe_trips_stream, streaming_sql.DEDUPE_TRIPS_STREAM_SQL, False),
    "distance_fare_density": (jobs.distance_fare_density, demand_sql.DISTANCE_FARE_DENSITY_SQL, False),
    "taxis_in_use": (jobs.taxis_in_use, demand_sql.TAXIS_IN_USE_SQL, False),
    "upfront_fare_quotes": (jobs.upfront_fare_quotes, demand_sql.UPFRONT_FARE_QUOTES_SQL, False),
    "monthly_drift_report": (jobs.monthly_drift_report, quality_sql.MONTHLY_DRIFT_REPORT_SQL, False),
    "tip_rate_by_zone": (jobs.tip_rate_by_zone, demand_sql.TIP_RATE_BY_ZONE_SQL, False),
    "fare_per_minute_by_hour": (jobs.fare_per_minute_by_hour, demand_sql.FARE_PER_MINUTE_BY_HOUR_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql, ordered = CASES[name]
    df = job(spark, data_dir)
    cols, expected = run_sql(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    assert_same_rows(rows_of(df.collect()), rows_of(expected), ordered=ordered)
