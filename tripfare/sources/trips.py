"""Readers for the trip table and its lookup tables.

Every reader checks the stored schema against the declared one before any
data is read, then reads the declared columns only, so Parquet column
pruning and filter pushdown apply to them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.schema import (
    CLEANED_SCHEMA,
    PAYMENT_TYPE_SCHEMA,
    RATE_CODE_SCHEMA,
    TAXI_ZONE_SCHEMA,
    TRIP_SCHEMA,
)


class SchemaMismatchError(ValueError):
    """Raised when a stored table lacks a declared column or types it differently."""


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"input path does not exist: {path}") from exc
        raise


def check_schema(stored: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Fail, naming the columns, when ``stored`` lacks or mistypes a declared column.

    Extra stored columns are allowed; they are not read.
    """
    have = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    mistyped = [
        f"{f.name} ({have[f.name].simpleString()}, expected {f.dataType.simpleString()})"
        for f in declared.fields
        if f.name in have and have[f.name] != f.dataType
    ]
    problems = []
    if missing:
        problems.append("missing columns: " + ", ".join(missing))
    if mistyped:
        problems.append("mistyped columns: " + ", ".join(mistyped))
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, declared: T.StructType, what: str
) -> DataFrame:
    """Read Parquet at ``path`` as ``declared`` after checking the stored schema.

    The files are listed once: the stored schema is checked, then the
    declared columns are selected in declared order, so extra stored columns
    are never read.
    """
    stored = _read_stored(spark, path)
    check_schema(stored.schema, declared, what)
    return stored.select(*[F.col(f"`{f.name}`") for f in declared.fields])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records as stored: NULL, NaN, repeated rows and wall-clock times kept."""
    return read_declared(spark, path, TRIP_SCHEMA, "trips")


def read_cleaned_trips(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table of cleaned trips, or None if there is none."""
    try:
        return read_declared(spark, path, CLEANED_SCHEMA, "cleaned_trips")
    except FileNotFoundError:
        return None


def read_keyless_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records of files without record ids; ``trip_id`` is a hash of the whole row.

    Equal records share an id, wherever they stand, so samples and splits by
    ``trip_id`` keep them together. A stored ``trip_id`` is not read.
    """
    declared = T.StructType([f for f in TRIP_SCHEMA.fields if f.name != "trip_id"])
    rows = read_declared(spark, path, declared, "trips")
    return rows.withColumn("trip_id", F.xxhash64(*rows.columns)).select(*TRIP_SCHEMA.names)


def read_taxi_zones(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, TAXI_ZONE_SCHEMA, "taxi_zones")


def read_rate_codes(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, RATE_CODE_SCHEMA, "rate_codes")


def read_payment_types(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, PAYMENT_TYPE_SCHEMA, "payment_types")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
