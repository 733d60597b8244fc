"""Runnable streaming jobs: each takes a session and a folder of Parquet tables.

Each job streams ``trips`` from ``data_dir`` until it has read every record
(an available-now trigger) and returns the final table. Checkpoint and output
are kept in ``state_dir``; a later call with the same folder reads only files
that are new. Without it, each call starts afresh in the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.operators.cleaning import clean_trips
from tripfare.schema import PICKUP
from tripfare.session import run_dir
from tripfare.sources.sinks import write_and_read_table
from tripfare.sources.trips import read_trips, table_path
from tripfare.streaming import aggregates, serving
from tripfare.streaming.dedupe import read_deduped, start_dedupe
from tripfare.streaming.incremental import read_incremental_clean, start_incremental_clean
from tripfare.streaming.source import read_trip_stream
from tripfare.streaming.upsert import KeyedTripTable, start_upsert


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern, since a stream takes a folder of files by its path but not a single file.
    return read_trip_stream(spark, f"{data_dir}/trips.parque[t]")


def incremental_clean_trips(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Cleaned trips built batch by batch from streamed records, then written filled."""
    root = state_dir or run_dir(spark, "incremental_clean")
    start_incremental_clean(_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    cleaned = read_incremental_clean(spark, f"{root}/table")
    return write_and_read_table(cleaned, f"{root}/cleaned/{uuid.uuid4().hex}")


def upsert_cleaned_trips(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streamed records merged by trip id, then cleaned and written as a table."""
    root = state_dir or run_dir(spark, "upsert_trips")
    table = KeyedTripTable(f"{root}/keyed")
    start_upsert(_stream(spark, data_dir), table, f"{root}/checkpoint")
    cleaned = clean_trips(table.current(spark))
    return write_and_read_table(cleaned, f"{root}/cleaned/{uuid.uuid4().hex}")


def hourly_demand_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running trips and average fare per pickup hour."""
    root = state_dir or run_dir(spark, "hourly_demand_stream")
    aggregates.start_hourly_demand(_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return aggregates.read_hourly_demand(spark, f"{root}/table")


def daily_totals_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running trips and fare total per pickup date."""
    root = state_dir or run_dir(spark, "daily_totals_stream")
    aggregates.start_daily_totals(_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return aggregates.read_daily_totals(spark, f"{root}/table")


def zone_window_demand_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Trips and average fare per pickup zone and 15-minute window."""
    root = state_dir or run_dir(spark, "zone_window_stream")
    aggregates.start_zone_window_demand(_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return aggregates.read_zone_window_demand(spark, f"{root}/table")


def dedupe_trips_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each streamed trip id passed on once."""
    root = state_dir or run_dir(spark, "dedupe_stream")
    start_dedupe(_stream(spark, data_dir), f"{root}/seen", f"{root}/checkpoint")
    return read_deduped(spark, f"{root}/seen")


def serve_fare_model(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, cutoff: str = "2022-03-01 00:00:00"
) -> DataFrame:
    """Trips picked up from ``cutoff`` on, scored by a model of the trips before it.

    The model is trained on the first call and kept in ``state_dir``; later calls only score new files.
    """
    root = state_dir or run_dir(spark, "serve_fare_model")
    since = F.lit(cutoff).cast("timestamp_ntz")
    model = serving.kept_model(spark, f"{root}/model")
    if model is None:
        history = read_trips(spark, table_path(data_dir, "trips")).where(F.col(PICKUP) < since)
        model = serving.train_and_keep(history, f"{root}/model")
    later = _stream(spark, data_dir).where(F.col(PICKUP) >= since)
    serving.start_scoring(later, model, f"{root}/scored", f"{root}/checkpoint")
    return serving.read_scored(spark, f"{root}/scored")
