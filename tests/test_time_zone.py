"""Results use wall-clock pickup times, whatever the session time zone."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, rows_of
from tests.duck import run_sql
from tripfare.operators import cleaning_sql, demand_sql, quality_sql
from tripfare.plans import jobs
from tripfare.streaming import jobs as stream_jobs
from tripfare.streaming import streaming_sql

CASES = {
    "trip_time_features": (jobs.trip_time_features, cleaning_sql.TRIP_TIME_FEATURES_SQL),
    "hourly_demand_by_weekday": (jobs.hourly_demand_by_weekday, demand_sql.HOURLY_DEMAND_BY_WEEKDAY_SQL),
    "daily_demand": (jobs.daily_demand, demand_sql.DAILY_DEMAND_SQL),
    "monthly_summary": (jobs.monthly_summary, demand_sql.MONTHLY_SUMMARY_SQL),
    "out_of_span_trips": (jobs.out_of_span_trips, quality_sql.OUT_OF_SPAN_TRIPS_SQL),
    "taxis_in_use": (jobs.taxis_in_use, demand_sql.TAXIS_IN_USE_SQL),
    "upfront_fare_quotes": (jobs.upfront_fare_quotes, demand_sql.UPFRONT_FARE_QUOTES_SQL),
    "monthly_drift_report": (jobs.monthly_drift_report, quality_sql.MONTHLY_DRIFT_REPORT_SQL),
    "zone_window_demand_stream": (stream_jobs.zone_window_demand_stream, streaming_sql.ZONE_WINDOW_DEMAND_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_queries_ignore_the_session_time_zone(spark, sf0001, name):
    job, sql = CASES[name]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    _, expected = run_sql(sf0001, sql)
    assert_same_rows(got, rows_of(expected))
