"""Incremental cleaning of arriving trip records.

Each micro-batch stores two things, exactly once (see :mod:`.sink`):

* ``rows``: the batch's records that pass the keep rule, with the derived
  time columns, but with their gaps **not yet filled**;
* ``stats``: partial fill statistics of all the batch's records: a count per
  value of each code column and a sum and count per amount column.

Fill values depend on every record read so far, so they are applied when the
table is read: the partial statistics of all committed batches are merged
(a few hundred rows), and their modes and means fill the stored rows. Rows
cleaned before later records arrived are thus always up to date, and no
stored row is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.functions.columns import is_present
from tripfare.operators.cleaning import (
    apply_fill_values,
    keep_valid,
    require_columns,
    with_time_features,
)
from tripfare.schema import (
    CLEANED_SCHEMA,
    CLEANING_INPUT_COLUMNS,
    DROPPED_COLUMNS,
    MEAN_FILLED_COLUMNS,
    MODE_FILLED_COLUMNS,
)
from tripfare.streaming.sink import CommittedBatchSink
from tripfare.streaming.source import run_to_completion

STATS_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def unfilled_clean_rows(raw: DataFrame) -> DataFrame:
    """Records passing the keep rule, with derived columns, gaps left as they are."""
    kept = [c for c in raw.columns if c not in DROPPED_COLUMNS]
    return with_time_features(keep_valid(raw)).select(
        *kept, "duration_minutes", "pickup_hour", "pickup_day_of_week"
    )


def partial_fill_stats(raw: DataFrame) -> DataFrame:
    """Per code column a count per present value; per amount column a sum and count."""
    codes = (
        raw.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                        for c in MODE_FILLED_COLUMNS
                    ]
                )
            )
        )
        .where(is_present("value"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.lit(None).cast("double"))
    )
    amounts = [c for c in MEAN_FILLED_COLUMNS if c in raw.columns]
    sums = raw.agg(
        *[F.count_if(is_present(c)).alias(f"n_{c}") for c in amounts],
        *[F.sum(F.when(is_present(c), F.col(c))).alias(f"s_{c}") for c in amounts],
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(None).cast("double").alias("value"),
                        F.col(f"n_{c}").cast("bigint").alias("n"),
                        F.col(f"s_{c}").cast("double").alias("total"),
                    )
                    for c in amounts
                ]
            )
        )
    )
    return codes.select(*STATS_SCHEMA.fieldNames()).unionByName(sums)


def merged_fill_values(stats: DataFrame) -> dict[str, object]:
    """Fill values from merged partial statistics: modes (smallest on ties) and means."""
    merged = stats.groupBy("column_name", "value").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    fills: dict[str, object] = {}
    rows = merged.collect()
    for c in MODE_FILLED_COLUMNS:
        counts = [(r["n"], r["value"]) for r in rows if r["column_name"] == c and r["value"] is not None]
        if counts:
            best = max(counts, key=lambda t: (t[0], -t[1]))
            fills[c] = best[1]
    for c in MEAN_FILLED_COLUMNS:
        parts = [r for r in rows if r["column_name"] == c and r["value"] is None]
        n = sum(r["n"] or 0 for r in parts)
        if n:
            fills[c] = sum(r["total"] or 0.0 for r in parts) / n
    return fills


def incremental_clean_sink(table_dir: str) -> CommittedBatchSink:
    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {"rows": unfilled_clean_rows(batch), "stats": partial_fill_stats(batch)}

    return CommittedBatchSink(table_dir, outputs)


def start_incremental_clean(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Clean a stream of trip records batch by batch into ``table_dir``.

    Progress is recorded in ``checkpoint_dir``; restarting with the same two
    folders resumes after the last committed batch, without loss or repeats.
    """
    require_columns(stream, CLEANING_INPUT_COLUMNS, "trips")
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        incremental_clean_sink(table_dir)
    )
    return run_to_completion(writer, available_now)


def read_incremental_clean(spark: SparkSession, table_dir: str, schema: T.StructType = CLEANED_SCHEMA) -> DataFrame:
    """The cleaned table: stored rows filled with the statistics of every record read."""
    sink = incremental_clean_sink(table_dir)
    rows = sink.read(spark, "rows", schema).drop("batch_id")
    fills = merged_fill_values(sink.read(spark, "stats", STATS_SCHEMA))
    return apply_fill_values(rows, fills).select(*schema.fieldNames())
