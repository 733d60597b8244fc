"""Months of the trip store are replaced as a whole; the rows are made up."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import date, datetime

import pytest

from tripfare.schema import PICKUP, TRIP_SCHEMA
from tripfare.sources import monthly_store
from tripfare.sources.monthly_store import MonthlyTripStore

JANUARY, FEBRUARY = datetime(2022, 1, 31, 23, 59, 59), datetime(2022, 2, 1)


def trips(spark, *rows):
    """Trips of (id, pickup, fare); all other columns are NULL."""
    place = {"trip_id": 0, PICKUP: 1, "fare_amount": 2}
    return spark.createDataFrame([tuple(r[place[n]] if n in place else None for n in TRIP_SCHEMA.names) for r in rows], TRIP_SCHEMA)


def held(store, spark):
    return sorted((r.trip_id, r[PICKUP], str(r.fare_amount)) for r in store.read(spark).collect())


@pytest.fixture
def store(spark, tmp_path):
    store = MonthlyTripStore(f"{tmp_path}/store")
    assert store.read(spark).count() == 0
    store.add(trips(spark, (1, JANUARY, 5.0), (1, JANUARY, 5.0), (2, FEBRUARY, -3.0), (3, FEBRUARY, float("nan")), (4, None, None)))
    return store


def files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{store.root}/records") for f in names}


def test_a_month_is_replaced_as_a_whole_and_others_stay(spark, store):
    others = [(1, JANUARY, "5.0"), (1, JANUARY, "5.0"), (4, None, "None")]
    before = files(store)
    for _ in range(2):  # the same file again changes nothing
        store.replace(date(2022, 2, 1), trips(spark, (3, FEBRUARY, 7.0), (9, FEBRUARY, 1.0)))
        assert held(store, spark) == sorted([*others, (3, FEBRUARY, "7.0"), (9, FEBRUARY, "1.0")], key=lambda r: r[0])
    assert before.items() <= files(store).items()
    store.replace(date(2022, 2, 1), trips(spark))
    assert held(store, spark) == others
    store.replace(None, trips(spark, (5, None, 2.0)))
    assert held(store, spark) == [*others[:2], (5, None, "2.0")]


def test_a_stop_before_the_change_over_leaves_the_old_month(spark, store, monkeypatch):
    before, corrected = held(store, spark), trips(spark, (3, FEBRUARY, 7.0))

    def stop(months):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(store, "_put_in_force", stop)
        with pytest.raises(KeyboardInterrupt):
            store.replace(date(2022, 2, 1), corrected)
    assert held(store, spark) == before
    store.replace(date(2022, 2, 1), corrected)
    assert [r for r in held(store, spark) if r[1] == FEBRUARY] == [(3, FEBRUARY, "7.0")]


def test_rows_of_another_month_change_nothing(spark, store):
    before = held(store, spark)
    with pytest.raises(ValueError, match="other months"):
        store.replace(date(2022, 2, 1), trips(spark, (3, FEBRUARY, 7.0), (1, JANUARY, 7.0)))
    assert held(store, spark) == before


def test_more_months_than_files_open_at_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monthly_store, "OPEN_MONTHS", 2)
    rows = [(i, datetime(2022, 1 + i % 7, 1) if i % 8 else None, 1.0) for i in range(80)]
    store = MonthlyTripStore(f"{tmp_path}/store")
    store.add(trips(spark, *rows).coalesce(1))
    assert held(store, spark) == [(i, pickup, "1.0") for i, pickup, _ in rows]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


STORE_MANY = """
import sys
from pyspark.sql import SparkSession, functions as F
from tripfare.schema import PICKUP, TRIP_SCHEMA
from tripfare.sources.monthly_store import MonthlyTripStore

root = sys.argv[1]
options = {"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{root}/events",
           "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}
spark = SparkSession.builder.master("local[1]").config(map=options).getOrCreate()
values = {"trip_id": F.col("id"), PICKUP: F.expr("timestamp_ntz'2022-01-15' + make_interval(0, int(id % 3))")}
rows = spark.range(0, 30000, 1, 1).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA])
MonthlyTripStore(f"{root}/store").add(rows)
spark.stop()
"""


def test_a_task_does_not_hold_the_records_it_stores(tmp_path):
    """Storing months takes no memory for sorting, so it can't grow with the records of a task."""
    (tmp_path / "events").mkdir()
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", STORE_MANY, str(tmp_path)], cwd=home, check=True, timeout=300)
    events = [json.loads(line) for log in (tmp_path / "events").iterdir() if log.suffix != ".crc" for line in log.open()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    storing = [t["Peak Execution Memory"] for t in tasks if t["Output Metrics"]["Records Written"] == 30000]
    assert storing == [0]
