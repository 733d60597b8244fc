"""Monthly trip files whose columns differ, read as one table.

Publishers change column order, spelling and types from month to month and
leave out columns that don't apply yet. Each file is matched to the declared
schema by itself, so one odd month neither breaks nor widens the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.schema import TRIP_SCHEMA
from tripfare.sources.trips import SchemaMismatchError

#: Stored types that fit a declared one without changing a value that real files hold.
WIDENED = {
    T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType()),
    T.DoubleType(): (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType()),
}


def declared_column(stored: T.StructType, field: T.StructField, what: str) -> Column:
    """The stored column that matches ``field`` by name, whatever its case; NULL if there is none."""
    matches = [f for f in stored.fields if f.name.lower() == field.name.lower()]
    if len(matches) > 1:
        raise SchemaMismatchError(f"{what}: several columns are named {field.name}")
    if not matches or isinstance(matches[0].dataType, T.NullType):
        return F.lit(None).cast(field.dataType).alias(field.name)
    found = matches[0]
    if found.dataType != field.dataType and found.dataType not in WIDENED.get(field.dataType, ()):
        raise SchemaMismatchError(f"{what}: {found.name} is {found.dataType.simpleString()}, expected {field.dataType.simpleString()}")
    return F.col(f"`{found.name}`").cast(field.dataType).alias(field.name)


def read_monthly_files(spark: SparkSession, files: Mapping[str, date | None], declared: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """All records of ``files`` (path to the month it is for) in the declared columns and ``file_month``.

    Records are neither merged nor dropped. A column that a file lacks is NULL
    there; columns that are not declared are not read. A file without any declared
    column, or with one of a type that might lose values, raises
    :class:`SchemaMismatchError`.
    """
    parts = [spark.createDataFrame([], T.StructType([*declared.fields, T.StructField("file_month", T.DateType())]))] if not files else []
    for path, month in files.items():
        rows = spark.read.parquet(path)
        if not {c.lower() for c in rows.columns} & {f.name.lower() for f in declared.fields}:
            raise SchemaMismatchError(f"{path}: none of the declared columns is there")
        columns = [declared_column(rows.schema, field, path) for field in declared.fields]
        parts.append(rows.select(*columns, F.lit(month).cast("date").alias("file_month")))
    return reduce(DataFrame.unionAll, parts)
