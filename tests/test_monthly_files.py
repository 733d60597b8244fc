"""Monthly files with differing columns are read as one table; the rows are made up."""

from __future__ import annotations

from datetime import date

import pytest

from tripfare.schema import TRIP_SCHEMA
from tripfare.sources.monthly import read_monthly_files
from tripfare.sources.trips import SchemaMismatchError


def test_files_are_matched_by_name_whatever_order_case_and_type(spark, tmp_path):
    spark.createDataFrame([(1, 2, 1.5, "N ")], "trip_id long, vendorid int, Airport_fee double, store_and_fwd_flag string").write.parquet(f"{tmp_path}/a")
    spark.createDataFrame([(7, float("nan"), 3, 1), (7, float("nan"), 3, 1)], "passenger_count long, fare_amount double, trip_id long, extra_column int").write.parquet(f"{tmp_path}/b")
    table = read_monthly_files(spark, {f"{tmp_path}/a": date(2022, 1, 1), f"{tmp_path}/b": None})
    assert table.schema[:-1].simpleString() == TRIP_SCHEMA.simpleString() and table.columns[-1] == "file_month"
    first, *others = sorted(table.collect(), key=lambda r: r.trip_id)
    assert (first.VendorID, first.airport_fee, first.store_and_fwd_flag, first.fare_amount, first.file_month) == (2, 1.5, "N ", None, date(2022, 1, 1))
    assert [(r.passenger_count, str(r.fare_amount), r.file_month) for r in others] == [(7.0, "nan", None)] * 2
    assert read_monthly_files(spark, {}).count() == 0


@pytest.mark.parametrize("schema", ["trip_id string", "fare_amount decimal(10,2)", "other long"])
def test_columns_that_cannot_fit_are_named(spark, tmp_path, schema):
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/x")
    with pytest.raises(SchemaMismatchError):
        read_monthly_files(spark, {f"{tmp_path}/x": None})
