"""Elastic-net regression of fare on distance from sufficient statistics.

For one feature, the elastic-net least-squares line with MLlib's defaults
(intercept fitted, feature and label standardised) has a closed form in the
count, means, variances and covariance of the data. Those moments are one
Spark aggregate, grouped by fold, so a whole cross-validation grid is scored
from a handful of numbers instead of 54 fits over the data:

* training moments of a fold are the merged moments of the other folds;
* the mean squared error of any line on a fold follows from that fold's
  moments: ``var_y − 2·b·cov + b²·var_x + (ȳ − a − b·x̄)²``.

``fit_with_mllib`` and ``cross_validate_with_mllib`` run MLlib's
``LinearRegression`` and ``CrossValidator`` (on the same hashed folds) for
any number of features; on one feature they agree with the closed form.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.functions.columns import safe_ratio
from tripfare.schema import DISTANCE, FARE

# Candidate penalty settings: reg_param x elastic_net_param x max_iter, last varying fastest.
REG_PARAMS = (0.001, 0.01, 0.1)
ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)
MAX_ITERS = (100, 200)


def parameter_grid(
    reg_params=REG_PARAMS, elastic_net_params=ELASTIC_NET_PARAMS, max_iters=MAX_ITERS
) -> list[tuple[float, float, int]]:
    return list(product(reg_params, elastic_net_params, max_iters))


@dataclass(frozen=True)
class Moments:
    """Count, means and centred sums of squares and products of (x, y)."""

    n: int
    mean_x: float
    mean_y: float
    sxx: float
    syy: float
    sxy: float

    @staticmethod
    def empty() -> "Moments":
        return Moments(0, 0.0, 0.0, 0.0, 0.0, 0.0)

    def merge(self, o: "Moments") -> "Moments":
        if self.n == 0:
            return o
        if o.n == 0:
            return self
        n = self.n + o.n
        dx = o.mean_x - self.mean_x
        dy = o.mean_y - self.mean_y
        w = self.n * o.n / n
        return Moments(
            n,
            self.mean_x + dx * o.n / n,
            self.mean_y + dy * o.n / n,
            self.sxx + o.sxx + dx * dx * w,
            self.syy + o.syy + dy * dy * w,
            self.sxy + o.sxy + dx * dy * w,
        )

    @property
    def var_x(self) -> float:
        return self.sxx / self.n

    @property
    def var_y(self) -> float:
        return self.syy / self.n

    @property
    def cov(self) -> float:
        return self.sxy / self.n


def moment_columns(x: str = DISTANCE, y: str = FARE) -> list[Column]:
    """Aggregate columns from which :class:`Moments` are built."""
    n = F.count(F.lit(1))
    return [
        n.alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        (F.var_pop(x) * n).alias("sxx"),
        (F.var_pop(y) * n).alias("syy"),
        (F.covar_pop(x, y) * n).alias("sxy"),
    ]


def moments_from_row(row) -> Moments:
    if row is None or not row["n"]:
        return Moments.empty()
    return Moments(int(row["n"]), row["mean_x"], row["mean_y"], row["sxx"], row["syy"], row["sxy"])


def elastic_net_line(m: Moments, reg_param: float, elastic_net_param: float) -> tuple[float | None, float | None]:
    """Coefficient and intercept of the penalised line of y on x.

    ``b = sign(r)·max(|r| − αλ/σy, 0)/(1 + (1 − α)λ/σy)·σy/σx``, ``a = ȳ − b·x̄``;
    with a constant x or y the line is flat at ȳ. (None, None) without rows.
    """
    if m.n == 0:
        return None, None
    sx = math.sqrt(max(m.var_x, 0.0))
    sy = math.sqrt(max(m.var_y, 0.0))
    if sx == 0.0 or sy == 0.0:
        return 0.0, m.mean_y
    lam, alpha = reg_param, elastic_net_param
    r = m.cov / (sx * sy)
    shrunk = max(abs(r) - alpha * lam / sy, 0.0) / (1.0 + (1.0 - alpha) * lam / sy)
    coef = math.copysign(shrunk, r) * sy / sx if shrunk > 0 else 0.0
    return coef, m.mean_y - coef * m.mean_x


def line_mse(m: Moments, coef: float, intercept: float) -> float | None:
    """Mean squared error of ``intercept + coef·x`` over the rows summarised by ``m``."""
    if m.n == 0:
        return None
    bias = m.mean_y - intercept - coef * m.mean_x
    mse = m.var_y - 2.0 * coef * m.cov + coef * coef * m.var_x + bias * bias
    return max(mse, 0.0)


@dataclass(frozen=True)
class CandidateScore:
    candidate: int
    reg_param: float
    elastic_net_param: float
    max_iter: int
    fold_rmse: tuple[float | None, ...]
    mean_rmse: float | None
    is_best: bool = False


def cross_validate(fold_moments: list[Moments], grid: list[tuple[float, float, int]]) -> list[CandidateScore]:
    """k-fold RMSE of every candidate; the lowest mean wins, the earlier on ties.

    Each candidate is fitted on the merged moments of the other folds and
    scored on the held-out fold. The mean is unweighted over folds.
    """
    k = len(fold_moments)
    train_moments = []
    for f in range(k):
        merged = Moments.empty()
        for g in range(k):
            if g != f:
                merged = merged.merge(fold_moments[g])
        train_moments.append(merged)
    scores = []
    for i, (lam, alpha, iters) in enumerate(grid, start=1):
        rmses = []
        for f in range(k):
            coef, intercept = elastic_net_line(train_moments[f], lam, alpha)
            mse = None if coef is None else line_mse(fold_moments[f], coef, intercept)
            rmses.append(None if mse is None else math.sqrt(mse))
        mean = None if any(r is None for r in rmses) or not rmses else sum(rmses) / len(rmses)
        scores.append(CandidateScore(i, lam, alpha, iters, tuple(rmses), mean))
    best = None
    for s in scores:
        if s.mean_rmse is not None and (best is None or s.mean_rmse < best.mean_rmse):
            best = s
    return [
        CandidateScore(s.candidate, s.reg_param, s.elastic_net_param, s.max_iter, s.fold_rmse, s.mean_rmse, s is best)
        for s in scores
    ]


def predict(coef: float, intercept: float, x: str = DISTANCE) -> Column:
    """The model's fare for a distance column."""
    return F.lit(intercept) + F.lit(coef) * F.col(x)


def regression_metrics(predictions: DataFrame, label: str = FARE, prediction: str = "prediction") -> DataFrame:
    """n, RMSE and R² in one aggregate.

    R² is taken about the mean of these rows; it is NULL when there are no
    rows or every label is equal, and RMSE is NULL without rows.
    """
    e = F.col(label) - F.col(prediction)
    mse = F.avg(e * e)
    return predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - safe_ratio(mse, F.var_pop(label))).alias("r2"),
    )


def fit_with_mllib(
    train: DataFrame,
    features: list[str] | tuple[str, ...] = (DISTANCE,),
    label: str = FARE,
    reg_param: float = 0.001,
    elastic_net_param: float = 0.0,
    max_iter: int = 100,
):
    """Fit MLlib's ``LinearRegression`` (intercept and standardisation on).

    Works for any number of features; returns the fitted model. A NULL feature
    is an error in the assembler, so callers pass cleaned rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        maxIter=max_iter,
    )
    return lr.fit(assembled.select("features", label))


def cross_validate_with_mllib(
    train: DataFrame,
    features: list[str] | tuple[str, ...] = (DISTANCE,),
    label: str = FARE,
    fold_col: str = "fold",
    grid: list[tuple[float, float, int]] | None = None,
    parallelism: int = 4,
):
    """k-fold cross-validation with MLlib, for any number of features.

    Uses the given fold column (so folds are the key-hashed ones, not a
    seeded shuffle), ``ParamGridBuilder`` over regParam × elasticNetParam ×
    maxIter in the grid's order, and fits candidates ``parallelism`` at a
    time. Returns the fitted ``CrossValidatorModel``; its ``avgMetrics`` are
    the mean fold RMSEs in grid order and ``bestModel`` is refitted on all
    training rows.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    grid = grid if grid is not None else parameter_grid()
    lr = LinearRegression(featuresCol="features", labelCol=label)
    maps = []
    for lam, alpha, iters in grid:
        maps += (
            ParamGridBuilder()
            .baseOn({lr.regParam: lam, lr.elasticNetParam: alpha, lr.maxIter: iters})
            .build()
        )
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=maps,
        evaluator=RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse"),
        foldCol=fold_col,
        parallelism=parallelism,
    )
    return cv.fit(assembled.select("features", label, fold_col))
