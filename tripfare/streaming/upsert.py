"""A trip table keyed by trip id, kept current by merging batches of records.

A record whose id is already in the table replaces the stored one; other
records are inserted. Re-delivered trip records are identical copies, so
replacing a stored record by its copy leaves the row unchanged: a merge only
has to append the records whose id is not stored yet. That keeps merges
cheap at any table size:

* the table is partitioned by pickup date, and copies share their pickup
  date, so the existing ids a batch must be checked against are read only
  from the dates the batch touches, and only their ``trip_id`` column;
* nothing is ever rewritten or deleted: each merge appends one new version
  of rows and then a commit record. Readers take committed versions only,
  so a half-written retry is invisible, a committed version is skipped when
  replayed, and merging records that are already stored appends nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.operators.quality import dedupe_trips
from tripfare.schema import PICKUP, TRIP_SCHEMA
from tripfare.streaming.source import run_to_completion

PARTITION = "pickup_date"
#: Repeated keys that are looked up in every task; with more, all records of a batch are shuffled by key.
MOST_REPEATED = 4_000_000

COMMIT_SCHEMA = T.StructType(
    [T.StructField("attempt", T.StringType()), T.StructField("version", T.LongType())]
)


def _once(records: DataFrame, repeated: DataFrame, key: str) -> DataFrame:
    """One record per key. Only those with a key in ``repeated`` (column ``_key``) are shuffled for it."""
    same = F.col(key).eqNullSafe(F.col("_key"))
    copies = records.join(F.broadcast(repeated), same, "left_semi")
    return records.join(F.broadcast(repeated), same, "left_anti").unionAll(dedupe_trips(copies, key))


class KeyedTripTable:
    """One record per key, stored as appended versions partitioned by pickup date under ``root``."""

    def __init__(self, root: str, key: str = "trip_id", schema: T.StructType = TRIP_SCHEMA):
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema

    def _commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return spark.createDataFrame([], COMMIT_SCHEMA)

    def _is_committed(self, spark: SparkSession, version: int) -> bool:
        return self._commits(spark).where(F.col("version") == F.lit(version)).limit(1).count() > 0

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        """Rows of committed versions with the partition column; None before the first merge."""
        tags = [T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType()), T.StructField(PARTITION, T.DateType())]
        try:
            appended = spark.read.schema(T.StructType([*self.schema.fields, *tags])).parquet(f"{self.root}/data")
        except AnalysisException:
            return None
        committed = appended.join(self._commits(spark), ["version", "attempt"], "left_semi")
        return committed.select(*self.schema.fieldNames(), PARTITION)

    def current(self, spark: SparkSession) -> DataFrame:
        """The table: one row per key."""
        stored = self._stored(spark)
        if stored is None:
            return spark.createDataFrame([], self.schema)
        return stored.select(*self.schema.fieldNames())

    def merge(self, records: DataFrame, version: int) -> None:
        """Upsert ``records`` by key as merge number ``version`` (idempotent per version)."""
        spark = records.sparkSession
        if self._is_committed(spark, version):
            return
        records = records.select(*self.schema.fieldNames())
        counts = records.groupBy(F.col(self.key).alias("_key")).count()
        repeated = counts.where("count > 1").select("_key").persist()
        few = repeated.count() <= MOST_REPEATED
        incoming = _once(records, repeated, self.key) if few else dedupe_trips(records, self.key)
        incoming = incoming.withColumn(PARTITION, F.to_date(PICKUP))
        stored = self._stored(spark)
        if stored is not None:
            touched = [r[0] for r in records.select(F.to_date(PICKUP)).distinct().collect()]
            dates = [d for d in touched if d is not None]
            in_touched = F.col(PARTITION).isin(dates) if dates else F.lit(False)
            if None in touched:
                in_touched = in_touched | F.col(PARTITION).isNull()
            known = stored.where(in_touched).select(self.key)
            incoming = incoming.join(known, self.key, "left_anti")
        attempt = "a" + uuid.uuid4().hex
        # rebalance: AQE gives each date about one task, splitting a date that is too big
        incoming.hint("rebalance", PARTITION).write.mode("errorifexists").partitionBy(PARTITION).parquet(
            f"{self.root}/data/version={version}/attempt={attempt}"
        )
        repeated.unpersist()
        marker = spark.createDataFrame([(attempt,)], "attempt string")
        marker.write.mode("append").parquet(f"{self.root}/_commits/version={version}")


def start_upsert(stream: DataFrame, table: KeyedTripTable, checkpoint_dir: str, available_now: bool = True):
    """Merge every micro-batch of a trip stream into ``table``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: table.merge(batch, batch_id)
    )
    return run_to_completion(writer, available_now)
