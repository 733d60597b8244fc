"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The table survives lost executors, is computed once however often it is
    used, and its file size lets Spark decide whether a join can broadcast it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(id_column: str, buckets: int) -> Column:
    """crc32 of the id's decimal digits modulo ``buckets``: a split that never changes with the cluster."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % buckets
