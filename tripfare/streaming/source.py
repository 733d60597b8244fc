"""Trip records as a stream of appended Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripfare.schema import TRIP_SCHEMA
from tripfare.sources.trips import check_schema


def read_trip_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the trip records arriving as Parquet files in ``folder``.

    Only files whose name matches ``file_pattern`` are read. The stored
    schema is checked against the declared one first, and the stream reads
    by the declared schema. ``max_files_per_trigger`` bounds how many new
    files one micro-batch takes.
    """
    stored = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    check_schema(stored, TRIP_SCHEMA, "trips")
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_completion(writer: DataStreamWriter, available_now: bool = True) -> StreamingQuery:
    """Start a query and, with ``available_now``, wait until it has read all input.

    Progress is in the query's checkpoint, so running it again with the same
    checkpoint resumes after the last committed micro-batch.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise RuntimeError(f"streaming query failed: {err}")
    return query
