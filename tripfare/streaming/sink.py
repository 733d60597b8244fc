"""An exactly-once ``foreachBatch`` sink that never deletes.

A micro-batch may run again after a failure. Each run of batch ``b`` writes
its outputs below ``<output>/batch_id=b/attempt=<id>/`` and, once all of
them are written, a commit marker ``_commits/batch_id=b`` naming the
attempt. Readers take only committed attempts, so half-written retries are
invisible, and a batch whose marker exists is skipped on replay. Nothing is
removed; abandoned attempts stay on disk for the operator to inspect.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [T.StructField("attempt", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def _is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a marker holds a row; a crash while it is written can leave an empty folder."""
    try:
        return not spark.read.schema(COMMIT_SCHEMA).parquet(path).isEmpty()
    except AnalysisException:
        return False


class CommittedBatchSink:
    """``foreachBatch`` target writing named outputs of every micro-batch exactly once.

    ``outputs`` maps a micro-batch to ``{name: DataFrame}``; each named output
    is stored under ``<root>/<name>``.
    """

    def __init__(self, root: str, outputs: Callable[[DataFrame], dict[str, DataFrame]]):
        self.root = root.rstrip("/")
        self.outputs = outputs

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _is_committed(spark, self._commit_path(batch_id)):
            return
        attempt = "a" + uuid.uuid4().hex
        for name, df in self.outputs(batch).items():
            df.write.mode("errorifexists").parquet(
                f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"
            )
        spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(
            self._commit_path(batch_id)
        )

    def commits(self, spark: SparkSession) -> DataFrame:
        """Committed (attempt, batch_id) pairs."""
        try:
            return spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return spark.createDataFrame([], COMMIT_SCHEMA)

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """Rows of output ``name`` from committed attempts, with their ``batch_id``."""
        full = T.StructType(list(schema.fields) + list(COMMIT_SCHEMA.fields))
        try:
            rows = spark.read.schema(full).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
        return rows.join(self.commits(spark), ["batch_id", "attempt"], "left_semi").drop("attempt")
