"""Physical plans have the shape that scales: checked on every job.

* no Python UDF: all work stays in JVM operators and generated code;
* no cartesian product or nested-loop join, and no sort-merge join: no
  report joins two large inputs; its joins are hash joins against
  size-checked lookups or small aggregates;
* the keep-rule filters reach the Parquet scan and only the needed columns
  are read.
"""

from __future__ import annotations

import re

import pytest

from tripfare.__main__ import available_jobs

JOBS = available_jobs()


def _plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def plans(spark, sf0001):
    # show scan metadata (pushed filters, read schema) in full
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        return {name: _plan(spark, fn(spark, sf0001)) for name, fn in sorted(JOBS.items())}
    finally:
        spark.conf.set(key, old)


def test_no_python_udf_anywhere(plans):
    offenders = [n for n, p in plans.items() if re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|InPandas", p)]
    assert offenders == []


def test_no_cross_or_sort_merge_joins(plans):
    offenders = [
        n for n, p in plans.items() if re.search(r"CartesianProduct|BroadcastNestedLoopJoin|SortMergeJoin", p)
    ]
    assert offenders == []


def test_keep_rule_reaches_the_scan(plans):
    plan = plans["hourly_demand"]
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
    assert "GreaterThan(fare_amount,0.0)" in plan and "GreaterThan(trip_distance,0.0)" in plan


def test_only_needed_columns_are_read(plans):
    read = re.search(r"ReadSchema: struct<([^>]*)>", plans["hourly_demand"]).group(1)
    columns = {c.split(":")[0] for c in read.split(",")}
    assert columns == {
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "PULocationID",
        "DOLocationID",
        "fare_amount",
    }


def test_lookups_join_by_broadcast(plans):
    for name in ("zone_demand", "top_routes", "borough_flows", "airport_trip_summary", "fare_by_rate_code"):
        assert "BroadcastHashJoin" in plans[name], name
