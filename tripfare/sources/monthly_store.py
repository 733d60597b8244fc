"""Trips stored by pickup month, where a corrected month takes the place of the old one.

Publishers now and then deliver a month again. Each delivery is written beside
the earlier ones, and a small table says which delivery counts for which month.
A month changes over when its row in that table is written, after all its
records are: a stop halfway leaves the old month in force, and the files of
other months are never touched. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.schema import PICKUP, TRIP_SCHEMA

PLACE = [T.StructField("delivery", T.StringType()), T.StructField("pickup_month", T.DateType())]
IN_FORCE_SCHEMA = T.StructType([*PLACE, T.StructField("version", T.LongType())])
#: Months whose files a task writes side by side; it sorts its records by month only if it meets more.
OPEN_MONTHS = 24


class MonthlyTripStore:
    """Trip records below ``root`` by calendar month of the pickup; NULL pickups are a month of their own.

    One writer at a time; readers may go on meanwhile.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def add(self, trips: DataFrame) -> None:
        """Store ``trips``; every month among them replaces what was stored for that month."""
        delivery = self._write(trips)
        months = self._records(trips.sparkSession).where(F.col("delivery") == delivery).select("delivery", "pickup_month").distinct()
        self._put_in_force(months)

    def replace(self, month: date | None, trips: DataFrame) -> None:
        """Let ``trips`` be all that is stored for ``month`` (its first day; None for NULL pickups).

        Without rows, the month becomes empty. Rows of another month raise a
        ValueError and change nothing.
        """
        spark = trips.sparkSession
        delivery = self._write(trips)
        wanted = F.lit(month).cast("date")
        strays = self._records(spark).where((F.col("delivery") == delivery) & ~F.col("pickup_month").eqNullSafe(wanted))
        if not strays.isEmpty():
            raise ValueError(f"the file for {month} holds trips of other months")
        self._put_in_force(spark.range(1).select(F.lit(delivery).alias("delivery"), wanted.alias("pickup_month")))

    def read(self, spark: SparkSession) -> DataFrame:
        """The records in force, as they were stored. Only their files are read."""
        latest = self._in_force(spark).groupBy("pickup_month").agg(F.max_by("delivery", "version").alias("delivery"))
        chosen = latest.groupBy("delivery").agg(F.collect_list("pickup_month").alias("months"), F.bool_or(F.col("pickup_month").isNull()).alias("unknown")).collect()
        if not chosen:
            return spark.createDataFrame([], TRIP_SCHEMA)
        month = F.col("pickup_month")
        places = [(F.col("delivery") == c.delivery) & (F.coalesce(month.isin(c.months), F.lit(False)) | (month.isNull() & F.lit(c.unknown))) for c in chosen]
        return self._records(spark).where(reduce(lambda a, b: a | b, places)).select(*TRIP_SCHEMA.names)

    def _write(self, trips: DataFrame) -> str:
        delivery = "d" + uuid.uuid4().hex
        rows = trips.select(*TRIP_SCHEMA.names, F.trunc(PICKUP, "month").alias("pickup_month"))
        conf, writers = trips.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
        before = conf.get(writers)
        conf.set(writers, str(OPEN_MONTHS))  # with one file at a time, every task would hold all its records to sort them
        try:
            rows.write.partitionBy("pickup_month").parquet(f"{self.root}/records/delivery={delivery}")
        finally:
            conf.set(writers, before)
        return delivery

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(T.StructType([*TRIP_SCHEMA.fields, *PLACE])).parquet(f"{self.root}/records")

    def _in_force(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(IN_FORCE_SCHEMA).parquet(f"{self.root}/in_force")
        except AnalysisException:  # nothing stored yet
            return spark.createDataFrame([], IN_FORCE_SCHEMA)

    def _put_in_force(self, months: DataFrame) -> None:
        """Append one file, so that all ``months`` change over together."""
        last = self._in_force(months.sparkSession).agg(F.max("version")).first()[0] or 0
        months.withColumn("version", F.lit(last + 1).cast("long")).coalesce(1).write.mode("append").parquet(f"{self.root}/in_force")
