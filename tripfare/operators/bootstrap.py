"""Bootstrap band around a least-squares line, from all rows at once.

Drawing as many rows as there are, with replacement, gives each row a count
that is close to Poisson with mean 1. Counts of equal points add up to a Poisson
count with their number as its mean, so each different point is drawn once per
resample, however many rows share it. The generator starts from the point's own
values: the band depends neither on the order of rows nor on their partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.operators.stats import confidence_band, plausible_trip
from tripfare.schema import DISTANCE, FARE

RESAMPLES = 1000


def _resampled_sums(resamples: int, seed: int, centre: tuple[float, float]):
    """(x, y, n) batches to the sums of n, x, y, x² and xy of each resample, with x and y taken from ``centre``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((resamples, 5))
        for batch in batches:
            x, y, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            keys = np.stack([x, y]).astype(np.float64).view(np.uint64)
            dx, dy = x - centre[0], y - centre[1]
            values = np.stack([np.ones_like(dx), dx, dy, dx * dx, dx * dy], axis=1)
            for low in range(0, len(x), 512):
                part = slice(low, low + 512)
                draws = [np.random.Generator(np.random.Philox([seed, int(a), int(b)])).poisson(m, resamples) for a, b, m in zip(*keys[:, part], n[part])]
                sums += np.array(draws).T @ values[part]
        columns = [pa.array(np.arange(resamples, dtype=np.int32)), *[pa.array(c) for c in sums.T.copy()]]
        yield pa.RecordBatch.from_arrays(columns, ["resample", "n", "x", "y", "xx", "xy"])

    return run


def bootstrap_band(df: DataFrame, x: str = DISTANCE, y: str = FARE, points: int = 100, resamples: int = RESAMPLES, seed: int = 1) -> DataFrame:
    """(point, x, fit, lower, upper): the line of y on x and the middle 95 % of the lines of ``resamples`` resamples.

    Each task draws for its share of the different points; only one row of
    sums for each resample reaches the driver. No rows when there are fewer than 3 or x is constant.
    """
    spark = df.sparkSession
    schema = f"point int, {x} double, fit double, lower double, upper double"
    line = confidence_band(df, x, y, points).select("point", x, "fit").toPandas().sort_values("point")
    if line.empty:
        return spark.createDataFrame([], schema)
    at, fit = line[x].to_numpy(), line["fit"].to_numpy()
    centre = float(at.mean()), float(fit.mean())
    cells = df.groupBy(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).agg(F.count("*").alias("n"))
    parts = cells.mapInArrow(_resampled_sums(resamples, seed, centre), "resample int, n double, x double, y double, xx double, xy double")
    sums = parts.groupBy("resample").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "xy")]).toPandas()
    n, sx, sy, sxx, sxy = (sums[c].to_numpy() for c in ("n", "x", "y", "xx", "xy"))
    spread = n * sxx - sx * sx
    drawn = spread > 0  # a tiny table can give a resample without a line
    slope = (n * sxy - sx * sy)[drawn] / spread[drawn]
    middle = (sy[drawn] - slope * sx[drawn]) / n[drawn]
    lines = centre[1] + middle[:, None] + slope[:, None] * (at - centre[0])
    lower, upper = np.percentile(lines, [2.5, 97.5], axis=0)
    rows = zip(range(len(at)), at.tolist(), fit.tolist(), lower.tolist(), upper.tolist())
    return spark.createDataFrame(list(rows), schema)


def distance_fare_bootstrap_band(cleaned: DataFrame) -> DataFrame:
    """Bootstrap band of the fare-on-distance line over plausible trips."""
    return bootstrap_band(cleaned.where(plausible_trip()))
