"""Refresh every report table from one cleaning pass.

The interactive workflow this library serves is: clean the trips once, then
draw charts and train the model from the cleaned trips. As a batch job that
becomes:

1. clean the raw trips and write them as a table in the output folder; every
   later step reads that table, so the cleaning and its fill-value scan run
   once and the lineage of each report starts at the written table;
2. compute each chart and report table from it and write it beside;
3. train the fare model on it and write the held-out predictions, the
   cross-validation scores and the summary.

Each table is written to its own folder, so a failed step can be rerun
without the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.operators import cleaning, demand, diagnostics, stats
from tripfare.operators import regression as reg
from tripfare.operators.histogram import equal_width_histogram
from tripfare.plans.fare_model import cv_scores_frame, train_fare_model
from tripfare.sources.sinks import write_and_read_table, write_table
from tripfare.sources.trips import read_rate_codes, read_taxi_zones, read_trips, table_path

FARE_BINS = 50


def report_builders(zones: DataFrame, rate_codes: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Report tables computed from cleaned trips, by name."""
    return {
        "fare_histogram": lambda c: equal_width_histogram(c, "fare_amount", FARE_BINS),
        "fare_histogram_0_100": lambda c: equal_width_histogram(
            c.where(stats.fare_in_chart_range()), "fare_amount", FARE_BINS
        ),
        "fare_central_tendency": lambda c: stats.central_tendency(c.where(stats.fare_in_chart_range())),
        "hourly_demand": demand.hourly_demand,
        "distance_fare_relation": stats.distance_fare_relation,
        "distance_fare_band": stats.distance_fare_band,
        "hourly_demand_by_weekday": demand.hourly_demand_by_weekday,
        "daily_demand": demand.daily_demand,
        "monthly_summary": demand.monthly_summary,
        "rolling_7day_demand": demand.rolling_demand,
        "zone_demand": lambda c: demand.zone_demand(c, zones),
        "top_routes": lambda c: demand.top_routes(c, zones),
        "borough_flows": lambda c: demand.borough_flows(c, zones),
        "airport_trip_summary": lambda c: demand.airport_trip_summary(c, zones),
        "fare_by_rate_code": lambda c: demand.fare_by_rate_code(c, rate_codes),
        "tip_rate_by_hour": demand.tip_rate_by_hour,
        "fare_distribution_by_zone": demand.fare_distribution_by_zone,
    }


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean once, write every report table and the model outputs under ``out_dir``.

    Returns one row per written table with its row count.
    """
    out_dir = out_dir.rstrip("/")
    raw = read_trips(spark, table_path(data_dir, "trips"))
    cleaned = write_and_read_table(cleaning.clean_trips(raw), f"{out_dir}/clean_trips")
    zones = read_taxi_zones(spark, table_path(data_dir, "taxi_zones"))
    rates = read_rate_codes(spark, table_path(data_dir, "rate_codes"))
    written = []
    for name, build in report_builders(zones, rates).items():
        write_table(build(cleaned), f"{out_dir}/{name}")
        written.append(name)
    model = train_fare_model(cleaned)
    predictions = model.predictions()
    write_table(predictions, f"{out_dir}/predict_fares")
    write_table(cv_scores_frame(spark, model), f"{out_dir}/cv_scores")
    write_table(reg.regression_metrics(predictions), f"{out_dir}/regression_metrics")
    write_table(diagnostics.residual_histogram(predictions), f"{out_dir}/residual_histogram")
    written += ["predict_fares", "cv_scores", "regression_metrics", "residual_histogram"]
    counts = [
        spark.read.parquet(f"{out_dir}/{name}").select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
        .groupBy("table").agg(F.sum("rows").alias("rows"))
        for name in ["clean_trips", *written]
    ]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary
