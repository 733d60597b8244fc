"""Scoring arriving trips with a kept fare model.

The model is one row in a table: the line, and the rate code that stands in
where a record has none. It is trained once and only read from then on, so a
restarted stream scores by the same line. Scored trips go through Spark's own
Parquet stream sink, whose log keeps them from being lost or repeated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfare.operators import regression as reg
from tripfare.operators.cleaning import apply_fill_values, clean_trips, compute_fill_values, keep_valid
from tripfare.plans.fare_model import MODEL_COLUMNS, standard_rate_segment, train_fare_model
from tripfare.schema import RATE_CODE
from tripfare.streaming.source import run_to_completion

KEPT_SCHEMA = "coefficient double, intercept double, rate_code double"
SCORED_SCHEMA = "trip_id bigint, trip_distance double, fare_amount double, prediction double"


class KeptModel(NamedTuple):
    """A trained line and the fill value of the rate code; NULL where the history gives none."""

    coefficient: float | None
    intercept: float | None
    rate_code: float | None


def train_and_keep(history: DataFrame, path: str) -> KeptModel:
    """Train on the raw trip records ``history`` and add the model to the table at ``path``."""
    fills = compute_fill_values(history, [RATE_CODE])
    model = train_fare_model(clean_trips(history, fills, columns=(*MODEL_COLUMNS, RATE_CODE)))
    kept = KeptModel(model.coefficient, model.intercept, fills[RATE_CODE])
    history.sparkSession.createDataFrame([kept], KEPT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return kept


def kept_model(spark: SparkSession, path: str) -> KeptModel | None:
    """The model kept at ``path``; None if there is none, also after a crash while it was written."""
    try:
        row = spark.read.schema(KEPT_SCHEMA).parquet(path).first()
    except AnalysisException:
        return None
    return KeptModel(*row) if row else None


def score_records(records: DataFrame, model: KeptModel) -> DataFrame:
    """Raw records that cleaning keeps at the standard rate, with their predicted fare."""
    filled = apply_fill_values(keep_valid(records), {RATE_CODE: model.rate_code})
    line = F.lit(None).cast("double") if model.coefficient is None else reg.predict(model.coefficient, model.intercept)
    return standard_rate_segment(filled).select(*MODEL_COLUMNS, line.alias("prediction"))


def start_scoring(stream: DataFrame, model: KeptModel, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the scored records of a trip stream to the table at ``table_dir``."""
    writer = score_records(stream, model).writeStream.format("parquet").option("path", table_dir)
    return run_to_completion(writer.option("checkpointLocation", checkpoint_dir), available_now)


def read_scored(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record scored so far."""
    return spark.read.schema(SCORED_SCHEMA).parquet(table_dir)
