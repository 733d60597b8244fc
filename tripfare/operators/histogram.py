"""Equal-width histograms computed on the cluster.

Two passes: one aggregate for the value range (two scalars come back), then
one partial-and-final aggregation of bin counts. Only the counts of at most
``bins`` groups cross the network, whatever the number of rows. Empty bins
are produced by joining the counts onto the full list of bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.functions.columns import col, is_present


def histogram_schema(count_name: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField("bin", T.IntegerType()),
            T.StructField("lower", T.DoubleType()),
            T.StructField("upper", T.DoubleType()),
            T.StructField(count_name, T.LongType()),
        ]
    )


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """Range actually split into bins: a single value widens to ±0.5."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def bin_index(v: Column, lo: float, width: float, bins: int) -> Column:
    """Bin of ``v`` such that ``lo + k*width <= v < lo + (k+1)*width``; the last bin is closed.

    The first guess comes from a division, which can land one bin off when
    ``v`` sits on an edge; comparing with the edges themselves corrects it,
    so every value falls in the bin whose reported edges contain it.
    """
    guess = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    guess = F.greatest(guess, F.lit(0))
    lower = F.lit(lo) + guess.cast("double") * F.lit(width)
    upper = F.lit(lo) + (guess + 1).cast("double") * F.lit(width)
    return (
        F.when((v < lower) & (guess > 0), guess - 1)
        .when((v >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )


def equal_width_histogram(
    df: DataFrame,
    column: str | Column,
    bins: int = 50,
    count_name: str = "trip_count",
) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins over its observed range.

    NULL and NaN are skipped. Returns one row per bin, empty bins with count
    0, ordered by bin; no rows when there are no values.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = df.sparkSession
    values = df.select(col(column).cast("double").alias("v")).where(is_present("v"))
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], histogram_schema(count_name))
    lo, hi = bin_edges(stats["lo"], stats["hi"], bins)
    width = (hi - lo) / bins
    counts = values.groupBy(bin_index(F.col("v"), lo, width, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    grid = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1).cast("double") * F.lit(width)).alias("upper"),
    )
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            "lower",
            "upper",
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
        .orderBy("bin")
    )


def grid_counts(df: DataFrame, x: str, y: str, x_max: float, y_max: float, bins: int) -> DataFrame:
    """(x_bin, y_bin, x_from, y_from, trip_count) for each cell of a ``bins`` by ``bins`` grid from 0 to the maxima.

    Cells hold their lower edges, and those at the maxima also their upper ones;
    empty cells are included. Rows off the grid are not counted.
    """
    def bin_of(name: str, maximum: float) -> F.Column:
        return F.least(F.floor(F.col(name) * bins / maximum), F.lit(bins - 1)).cast("int")

    on_grid = F.col(x).between(0, x_max) & F.col(y).between(0, y_max)
    found = df.where(on_grid).groupBy(bin_of(x, x_max).alias("x_bin"), bin_of(y, y_max).alias("y_bin")).agg(F.count(F.lit(1)).alias("trip_count"))
    cells = df.sparkSession.range(bins * bins).select((F.col("id") % bins).cast("int").alias("y_bin"), F.floor(F.col("id") / bins).cast("int").alias("x_bin"))
    edges = [(F.col(f"{side}_bin") * F.lit(maximum / bins)).alias(f"{side}_from") for side, maximum in (("x", x_max), ("y", y_max))]
    return cells.join(found, ["x_bin", "y_bin"], "left").select("x_bin", "y_bin", *edges, F.coalesce("trip_count", F.lit(0)).alias("trip_count"))
