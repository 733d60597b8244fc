"""Diagnostics of a fitted fare model over all held-out rows.

Residual charts are computed on the cluster over every test row rather than
on a local sample: the histogram reuses the equal-width operator, and the
kernel density sums Gaussian kernels per grid point as a grouped aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.functions.columns import is_present, nan_to_null
from tripfare.operators.histogram import equal_width_histogram
from tripfare.schema import FARE

RESIDUAL_BINS = 20
DENSITY_POINTS = 200


def with_residual(predictions: DataFrame, label: str = FARE, prediction: str = "prediction") -> DataFrame:
    return predictions.withColumn("residual", F.col(label) - F.col(prediction))


def residual_histogram(predictions: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    """Equal-width histogram of actual minus predicted fare."""
    return equal_width_histogram(with_residual(predictions), "residual", bins, count_name="residual_count")


def prediction_extent(predictions: DataFrame, label: str = FARE, prediction: str = "prediction") -> DataFrame:
    """Least and greatest value across actual and predicted fares (NULL and NaN skipped)."""
    a, p = nan_to_null(label), nan_to_null(prediction)
    stats = predictions.agg(
        F.min(a).alias("min_a"), F.max(a).alias("max_a"), F.min(p).alias("min_p"), F.max(p).alias("max_p")
    )
    return stats.select(
        F.least("min_a", "min_p").alias("low"), F.greatest("max_a", "max_p").alias("high")
    )


def density_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("point", T.IntegerType()),
            T.StructField("residual", T.DoubleType()),
            T.StructField("density", T.DoubleType()),
            T.StructField("scaled_count", T.DoubleType()),
        ]
    )


def residual_density(
    predictions: DataFrame, points: int = DENSITY_POINTS, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Gaussian kernel density of residuals on ``points`` evenly spaced values.

    Bandwidth is Scott's rule, ``stddev_samp · n^(−1/5)``. Equal residuals are
    counted once with their multiplicity, then each distinct value adds its
    kernel to every grid point; the per-point sums are partial aggregates,
    so at most ``points`` rows per task are shuffled. ``scaled_count``
    overlays the density on a ``bins``-bin histogram of the same values.
    No rows when the bandwidth is 0 or undefined.
    """
    spark = predictions.sparkSession
    res = with_residual(predictions).select("residual").where(is_present("residual"))
    stats = res.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("residual").alias("sd"),
        F.min("residual").alias("lo"),
        F.max("residual").alias("hi"),
    ).first()
    n, sd = stats["n"], stats["sd"]
    if not n or sd is None or math.isnan(sd) or sd == 0.0:
        return spark.createDataFrame([], density_schema())
    b = sd * n ** (-0.2)
    lo, hi = stats["lo"], stats["hi"]
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    norm = n * b * math.sqrt(2.0 * math.pi)
    scale = n * (hi - lo) / bins
    grid_x = F.lit(lo) + F.col("point").cast("double") * F.lit(step)
    kernel = F.col("w") * F.exp(F.lit(-0.5) * F.pow((grid_x - F.col("residual")) / F.lit(b), 2))
    sums = (
        res.groupBy("residual")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .select("residual", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .groupBy("point")
        .agg(F.sum(kernel).alias("k"))
    )
    return sums.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + F.col("point").cast("double") * F.lit(step)).alias("residual"),
        (F.col("k") / F.lit(norm)).alias("density"),
        (F.col("k") / F.lit(norm) * F.lit(scale)).alias("scaled_count"),
    ).orderBy("point")
