"""Writers: Parquet tables and CSV exports.

Writes are distributed (one file per task) rather than funnelled through
the driver. Nothing here deletes a folder unless the caller asks for
``mode="overwrite"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamp text format of CSV exports.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as stored.

    The returned frame reads the written files, so its lineage starts there.
    """
    write_table(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, limit: int | None = None, mode: str = "errorifexists") -> None:
    """Write a folder of CSV files, each with a header line.

    ``limit`` caps the number of rows written (which rows is unspecified);
    ``None`` writes them all. Timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
    """
    out = df.limit(limit) if limit is not None else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
