"""Dropping re-delivered trip records from a stream.

Every micro-batch is merged into a :class:`KeyedTripTable`, which appends
only the trip ids it has not stored yet, so each id is passed on exactly
once, however far apart its copies arrive and across restarts.

This beats Spark's streaming ``dropDuplicates`` at scale on two counts:

* the seen ids live in the table (partitioned by pickup date, read only for
  the dates a batch touches and only the id column), not in an ever-growing
  state store; pickups years outside the data set's span rule out an
  event-time watermark as a bound;
* of each batch, only records whose id repeats are shuffled by id, with a
  hash aggregate that collapses copies inside each task, so an id delivered a
  huge number of times never loads one task with all of its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripfare.schema import DISTANCE, FARE, PICKUP
from tripfare.streaming.upsert import KeyedTripTable, start_upsert

DEDUPED_COLUMNS = ("trip_id", "VendorID", PICKUP, FARE, DISTANCE)


def start_dedupe(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Pass each trip id of ``stream`` on once, into the keyed table at ``table_dir``."""
    return start_upsert(stream, KeyedTripTable(table_dir), checkpoint_dir, available_now)


def read_deduped(spark: SparkSession, table_dir: str, columns: tuple[str, ...] = DEDUPED_COLUMNS) -> DataFrame:
    """Every trip id passed on so far, with the record it first arrived with."""
    return KeyedTripTable(table_dir).current(spark).select(*columns)
