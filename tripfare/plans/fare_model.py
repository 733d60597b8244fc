"""Training and evaluation of the fare-on-distance model.

The plan, over cleaned trips:

1. keep the standard-rate segment (rate code 1);
2. trim fare outliers, then distance outliers, with sequential Tukey fences;
3. split 80/20 into training and test rows by a hash of the trip id, and
   give training rows one of three folds the same way;
4. score 18 elastic-net candidates by three-fold cross-validated RMSE and
   refit the winner on all training rows;
5. predict the held-out fares and report RMSE and R².

Spark work: the segment's three columns are written once to the shared
folder, and all later steps read that narrow table: two quartile aggregates
per fenced column, one aggregate of moments grouped by (side, fold), and one
metrics aggregate over the test rows. Only fences, at most four moment rows and the metrics reach the
driver; the predictions stay a lazy DataFrame that any number of reports
and sinks can consume.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.operators import regression as reg
from tripfare.operators.outliers import (
    QUARTILE_RELATIVE_ERROR,
    Fence,
    apply_fences,
    sequential_fences,
)
from tripfare.operators.sampling import FOLDS, SPLIT_SEED, TRAIN_FRACTION, train_test_split
from tripfare.schema import DISTANCE, FARE, RATE_CODE
from tripfare.session import run_dir
from tripfare.sources.sinks import write_and_read_table

STANDARD_RATE = 1.0
MODEL_COLUMNS = ("trip_id", DISTANCE, FARE)


def standard_rate_segment(cleaned: DataFrame, rate_code: float = STANDARD_RATE) -> DataFrame:
    """Cleaned trips at the given (filled) rate code."""
    return cleaned.where(F.col(RATE_CODE) == F.lit(rate_code))


@dataclass
class FareModel:
    """Everything a training run decided, plus lazy frames of its rows."""

    fences: list[Fence]
    segment_rows: int
    trimmed_rows: int
    train_rows: int
    test_rows: int
    scores: list[reg.CandidateScore]
    fold_moments: list[reg.Moments]
    train_moments: reg.Moments
    best: reg.CandidateScore | None
    coefficient: float | None
    intercept: float | None
    segment: DataFrame = field(repr=False)
    trimmed: DataFrame = field(repr=False)
    split: DataFrame = field(repr=False)

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("side") == "test").select(*MODEL_COLUMNS)

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("side") == "train").select(*MODEL_COLUMNS, "fold")

    def predictions(self, rows: DataFrame | None = None) -> DataFrame:
        """``rows`` (default: the test rows) with the model's prediction added."""
        rows = self.test if rows is None else rows
        if self.coefficient is None:
            return rows.withColumn("prediction", F.lit(None).cast("double"))
        return rows.withColumn("prediction", reg.predict(self.coefficient, self.intercept))


def train_fare_model(
    cleaned: DataFrame,
    rate_code: float = STANDARD_RATE,
    exact_fences: bool = True,
    relative_error: float = QUARTILE_RELATIVE_ERROR,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
    folds: int = FOLDS,
    grid: list[tuple[float, float, int]] | None = None,
) -> FareModel:
    """Trim, split, cross-validate and refit the fare model; see the module notes.

    Fences use exact quartiles by default. Fares sit on 50-cent steps, so a
    sketched quartile can land one step away from the exact one and move
    thousands of rows across a fence; exact quartiles make the trimmed rows,
    and so the model, the same on every run. Their buffers count distinct
    fares and distances, not rows. ``exact_fences=False`` uses the sketch
    with ``relative_error``.
    """
    grid = grid if grid is not None else reg.parameter_grid()
    segment = standard_rate_segment(cleaned, rate_code).select(*MODEL_COLUMNS)
    segment = write_and_read_table(segment, run_dir(cleaned.sparkSession, "model_rows"))
    fences = sequential_fences(segment, exact=exact_fences, relative_error=relative_error)
    segment_rows = fences[0].rows_in if fences else 0
    trimmed = apply_fences(segment, fences) if fences else segment.limit(0)
    split = train_test_split(trimmed, train_fraction, seed, folds)

    rows = split.groupBy("side", "fold").agg(*reg.moment_columns()).collect()
    fold_moments = [reg.Moments.empty() for _ in range(folds)]
    test_rows = 0
    for row in rows:
        if row["side"] == "test":
            test_rows += int(row["n"])
        else:
            fold_moments[int(row["fold"])] = reg.moments_from_row(row)
    train_moments = reg.Moments.empty()
    for m in fold_moments:
        train_moments = train_moments.merge(m)

    scores = reg.cross_validate(fold_moments, grid)
    best = next((s for s in scores if s.is_best), None)
    coef = intercept = None
    if best is not None:
        coef, intercept = reg.elastic_net_line(train_moments, best.reg_param, best.elastic_net_param)
    return FareModel(
        fences=fences,
        segment_rows=segment_rows,
        trimmed_rows=train_moments.n + test_rows,
        train_rows=train_moments.n,
        test_rows=test_rows,
        scores=scores,
        fold_moments=fold_moments,
        train_moments=train_moments,
        best=best,
        coefficient=coef,
        intercept=intercept,
        segment=segment,
        trimmed=trimmed,
        split=split,
    )


def cv_scores_frame(spark, model: FareModel) -> DataFrame:
    """One row per candidate: parameters, RMSE per fold, mean and the winner flag."""
    folds = len(model.fold_moments)
    rows = [
        (s.candidate, s.reg_param, s.elastic_net_param, s.max_iter, *s.fold_rmse, s.mean_rmse, s.is_best)
        for s in model.scores
    ]
    fold_cols = ", ".join(f"rmse_fold{f} double" for f in range(folds))
    schema = (
        "candidate int, reg_param double, elastic_net_param double, max_iter int, "
        f"{fold_cols}, mean_rmse double, is_best boolean"
    )
    return spark.createDataFrame(rows, schema)
