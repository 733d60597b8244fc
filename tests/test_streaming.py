"""Streaming jobs end with the same tables as their batch counterparts.

Trip tables are cut into files in stored order; the streams read them a
file per micro-batch, stop after the first half, and resume from their
checkpoints once the rest has arrived.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tripfare.operators.cleaning import clean_trips, compute_fill_values
from tripfare.operators.demand import daily_demand, hourly_demand
from tripfare.operators.quality import SPAN_END, SPAN_START, dedupe_trips
from tripfare.plans.fare_model import train_fare_model
from tripfare.sources.trips import read_trips, table_path
from tripfare.streaming import aggregates, upsert
from tripfare.streaming import jobs as stream_jobs
from tripfare.streaming.dedupe import DEDUPED_COLUMNS, read_deduped, start_dedupe
from tripfare.streaming.incremental import (
    incremental_clean_sink,
    read_incremental_clean,
    start_incremental_clean,
)
from tripfare.streaming.source import read_trip_stream
from tripfare.streaming.upsert import KeyedTripTable, start_upsert

PARTS = 6


def _split(data_dir):
    table = pq.read_table(table_path(data_dir, "trips"))
    root = tempfile.mkdtemp(prefix="tripfare-stream-")
    files = []
    step = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        path = os.path.join(root, "incoming", f"part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        files.append((path, table.slice(i * step, step)))
    return root, files


@pytest.fixture(scope="module")
def arrivals(odd):
    """Arrival files cut from the odd-case table (repeated keys, NULLs, NaNs)."""
    return _split(odd)


def _deliver(files, upto):
    for path, chunk in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def _run_in_two_halves(spark, arrivals, start):
    """Deliver half the files, run, deliver the rest, run again from the checkpoint."""
    root, files = arrivals
    run = tempfile.mkdtemp(prefix="run-", dir=root)
    folder = os.path.join(root, "incoming")
    _deliver(files, PARTS // 2)
    start(read_trip_stream(spark, folder, max_files_per_trigger=1), run)
    _deliver(files, PARTS)
    start(read_trip_stream(spark, folder, max_files_per_trigger=1), run)
    return run


def test_incremental_clean_equals_batch_clean(spark, arrivals, odd):
    run = _run_in_two_halves(
        spark, arrivals, lambda s, r: start_incremental_clean(s, f"{r}/table", f"{r}/cp")
    )
    got = read_incremental_clean(spark, f"{run}/table")
    want = clean_trips(read_trips(spark, table_path(odd, "trips")))
    assert got.columns == want.columns
    assert_same_rows(rows_of(got.collect()), rows_of(want.collect()))


def test_incremental_clean_replayed_batch_is_not_repeated(spark, arrivals, odd):
    root, _ = arrivals
    table = tempfile.mkdtemp(prefix="replay-", dir=root)
    sink = incremental_clean_sink(table)
    batch = read_trips(spark, table_path(odd, "trips")).limit(500)
    sink(batch, 0)
    sink(batch, 0)  # a replay of the same micro-batch after a failure
    got = read_incremental_clean(spark, table)
    want = clean_trips(batch)
    assert got.count() == want.count()


def test_hourly_and_daily_streams_equal_batch(spark, arrivals, odd):
    run = _run_in_two_halves(
        spark,
        arrivals,
        lambda s, r: (
            aggregates.start_hourly_demand(s, f"{r}/hourly", f"{r}/cp_h"),
            aggregates.start_daily_totals(s, f"{r}/daily", f"{r}/cp_d"),
        ),
    )
    cleaned = clean_trips(read_trips(spark, table_path(odd, "trips")))
    got = aggregates.read_hourly_demand(spark, f"{run}/hourly")
    assert_same_rows(rows_of(got.collect()), rows_of(hourly_demand(cleaned).collect()), ordered=True)
    got = aggregates.read_daily_totals(spark, f"{run}/daily")
    want = daily_demand(cleaned).select("pickup_date", "trip_count", "fare_total")
    assert_same_rows(rows_of(got.collect()), rows_of(want.collect()))


def test_zone_window_stream_loses_no_late_row(spark, arrivals, odd):
    # the odd table is in no order: records are up to the whole span late
    run = _run_in_two_halves(
        spark, arrivals, lambda s, r: aggregates.start_zone_window_demand(s, f"{r}/zw", f"{r}/cp")
    )
    got = aggregates.read_zone_window_demand(spark, f"{run}/zw")
    cleaned = clean_trips(read_trips(spark, table_path(odd, "trips")))
    p = F.col("tpep_pickup_datetime")
    in_span = (p >= F.lit(SPAN_START).cast("timestamp_ntz")) & (p < F.lit(SPAN_END).cast("timestamp_ntz"))
    minute = F.minute(p) - F.minute(p) % 15
    start = F.date_trunc("hour", p).cast("timestamp_ntz") + F.make_dt_interval(mins=minute)
    want = (
        cleaned.where(in_span)
        .groupBy("PULocationID", start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare"))
    )
    assert_same_rows(rows_of(got.collect()), rows_of(want.collect()))


def test_dedupe_stream_passes_each_trip_once(spark, arrivals, odd):
    run = _run_in_two_halves(spark, arrivals, lambda s, r: start_dedupe(s, f"{r}/seen", f"{r}/cp"))
    got = read_deduped(spark, f"{run}/seen")
    want = dedupe_trips(read_trips(spark, table_path(odd, "trips"))).select(*DEDUPED_COLUMNS)
    assert_same_rows(rows_of(got.collect()), rows_of(want.collect()))


def test_upsert_equals_clean_of_deduped_and_is_idempotent(spark, arrivals, odd):
    run = _run_in_two_halves(
        spark, arrivals, lambda s, r: start_upsert(s, KeyedTripTable(f"{r}/keyed"), f"{r}/cp")
    )
    table = KeyedTripTable(f"{run}/keyed")
    raw = read_trips(spark, table_path(odd, "trips"))
    want = clean_trips(dedupe_trips(raw))
    got = clean_trips(table.current(spark))
    assert_same_rows(rows_of(got.collect()), rows_of(want.collect()))
    before = rows_of(table.current(spark).collect())
    table.merge(raw.limit(2000), version=10_000)  # records already applied
    after = rows_of(table.current(spark).collect())
    assert_same_rows(after, before)


def test_uncommitted_merge_attempt_is_invisible_and_replay_is_clean(spark, arrivals, odd):
    root, _ = arrivals
    table = KeyedTripTable(tempfile.mkdtemp(prefix="keyed-", dir=root))
    raw = read_trips(spark, table_path(odd, "trips"))
    first = raw.limit(3000)
    table.merge(first, version=0)
    # made up for the test: a merge that died after writing its rows but before committing them
    dead = f"{table.root}/data/version=1/attempt=adead/pickup_date=2022-01-01"
    raw.limit(50).write.parquet(dead)
    assert table.current(spark).count() == dedupe_trips(first).count()
    table.merge(raw, version=1)  # the replayed merge
    table.merge(raw, version=1)  # replayed again after it committed
    got = rows_of(table.current(spark).collect())
    assert_same_rows(got, rows_of(dedupe_trips(raw).collect()))


def test_a_crash_while_the_marker_is_written_loses_and_repeats_nothing(spark, odd):
    root = tempfile.mkdtemp(prefix="tripfare-crash-")
    raw = read_trips(spark, table_path(odd, "trips")).limit(300)
    for marker in ("sink/_commits/batch_id=0", "keyed/_commits/version=0"):
        os.makedirs(os.path.join(root, marker))  # what a crash leaves behind
    sink, table = incremental_clean_sink(f"{root}/sink"), KeyedTripTable(f"{root}/keyed")
    for _ in range(2):
        sink(raw, 0)
        table.merge(raw, 0)
    assert read_incremental_clean(spark, f"{root}/sink").count() == clean_trips(raw).count()
    assert table.current(spark).count() == dedupe_trips(raw).count()


@pytest.mark.parametrize("job", ["hourly_demand_stream", "daily_totals_stream", "zone_window_demand_stream", "incremental_clean_trips", "upsert_cleaned_trips", "dedupe_trips_stream"])
def test_jobs_read_a_folder_of_files_and_resume(spark, odd, job):
    run = getattr(stream_jobs, job)
    root = tempfile.mkdtemp(prefix="tripfare-folder-")
    trips = pq.read_table(table_path(odd, "trips")).slice(0, 2000)
    os.makedirs(f"{root}/trips.parquet")
    pq.write_table(trips.slice(0, 1200), f"{root}/trips.parquet/part-0.parquet")
    run(spark, root, state_dir=f"{root}/state")
    pq.write_table(trips.slice(1200), f"{root}/trips.parquet/part-1.parquet")
    resumed = run(spark, root, state_dir=f"{root}/state")
    assert_same_rows(rows_of(resumed.collect()), rows_of(run(spark, root).collect()))


def test_kept_model_scores_later_trips_across_a_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="tripfare-serving-")
    trips = pq.read_table(table_path(odd, "trips"))
    half = trips.num_rows // 2
    os.makedirs(f"{root}/trips.parquet")
    pq.write_table(trips.slice(0, half), f"{root}/trips.parquet/part-0.parquet")
    cutoff = "2022-02-01 00:00:00"
    before = read_trips(spark, f"{root}/trips.parquet").where(F.col("tpep_pickup_datetime") < F.lit(cutoff).cast("timestamp_ntz"))
    model = train_fare_model(clean_trips(before))
    rate_code = compute_fill_values(before, ["RatecodeID"])["RatecodeID"]
    stream_jobs.serve_fare_model(spark, root, state_dir=f"{root}/state", cutoff=cutoff)
    pq.write_table(trips.slice(half), f"{root}/trips.parquet/part-1.parquet")  # must not change the model
    scored = stream_jobs.serve_fare_model(spark, root, state_dir=f"{root}/state", cutoff=cutoff)
    later = read_trips(spark, f"{root}/trips.parquet").where(F.col("tpep_pickup_datetime") >= F.lit(cutoff).cast("timestamp_ntz"))
    kept = clean_trips(later, {"RatecodeID": rate_code}).where("RatecodeID = 1")
    want = model.predictions(kept.select("trip_id", "trip_distance", "fare_amount"))
    assert_same_rows(rows_of(scored.collect()), rows_of(want.collect()))


@pytest.mark.parametrize("most_repeated", [0, 10])
def test_merge_shuffles_only_repeated_records_by_key(spark, sf0001, tmp_path, monkeypatch, most_repeated):
    trips = read_trips(spark, table_path(sf0001, "trips")).dropDuplicates(["trip_id"]).orderBy("trip_id").limit(50).localCheckpoint()
    batch = trips.unionAll(trips.limit(3)).unionAll(trips.limit(1).withColumn("trip_id", F.lit(None).cast(trips.schema["trip_id"].dataType)))
    shuffled = []
    monkeypatch.setattr(upsert, "dedupe_trips", lambda rows, key: shuffled.append(rows.count()) or dedupe_trips(rows, key))
    monkeypatch.setattr(upsert, "MOST_REPEATED", most_repeated)
    table = upsert.KeyedTripTable(str(tmp_path / "table"))
    table.merge(batch, 0)
    assert shuffled == [6 if most_repeated else 54]
    assert Counter(r.trip_id for r in table.current(spark).collect()) == Counter([None, *(r.trip_id for r in trips.collect())])
