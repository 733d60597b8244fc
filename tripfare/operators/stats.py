"""Distribution and relationship statistics of fares.

Every statistic is a single Spark aggregate. Moments are the population
moments Spark keeps with a numerically stable update, so constant columns
give exactly zero variance and undefined results come out as NULL instead
of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.functions.columns import col, positive, safe_ratio
from tripfare.schema import DISTANCE, FARE

# Fare range of the 0-100 dollar chart.
CHART_FARE_MIN = 0.0
CHART_FARE_MAX = 100.0
# Plausible trips of the distance-fare chart: 0 < fare <= 100, 0 < distance < 50.
PLAUSIBLE_FARE_MAX = 100.0
PLAUSIBLE_DISTANCE_MAX = 50.0
# Two-sided 95% normal quantile.
Z_95 = 1.96


def fare_in_chart_range(fare: str = FARE, lo: float = CHART_FARE_MIN, hi: float = CHART_FARE_MAX) -> Column:
    """lo <= fare <= hi (NaN never passes)."""
    return F.col(fare).between(F.lit(lo), F.lit(hi)) & ~F.isnan(F.col(fare))


def plausible_trip(fare: str = FARE, distance: str = DISTANCE) -> Column:
    """0 < fare <= 100 and 0 < distance < 50."""
    return (
        positive(fare)
        & (F.col(fare) <= F.lit(PLAUSIBLE_FARE_MAX))
        & positive(distance)
        & (F.col(distance) < F.lit(PLAUSIBLE_DISTANCE_MAX))
    )


def central_tendency(df: DataFrame, column: str = FARE) -> DataFrame:
    """n, mean, median (middle value, or mean of the two middle ones) and mode.

    The mode takes the smallest value on ties. Exact median and mode keep one
    counter per distinct value, merged map-side, so memory follows the number
    of distinct fares, not rows. All three are NULL when n is 0.
    """
    c = col(column)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(c).alias("mean_fare"),
        F.median(c).cast("double").alias("median_fare"),
        F.mode(c, True).cast("double").alias("mode_fare"),
    )


# --- least squares -----------------------------------------------------------

def moment_aggregates(x: str | Column = DISTANCE, y: str | Column = FARE, prefix: str = "") -> list[Column]:
    """Count, means and population (co)variances of x and y, as aggregate columns."""
    x, y = col(x), col(y)
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.avg(x).alias(f"{prefix}mean_x"),
        F.avg(y).alias(f"{prefix}mean_y"),
        F.var_pop(x).alias(f"{prefix}var_x"),
        F.var_pop(y).alias(f"{prefix}var_y"),
        F.covar_pop(x, y).alias(f"{prefix}cov_xy"),
        F.min(x).alias(f"{prefix}min_x"),
        F.max(x).alias(f"{prefix}max_x"),
    ]


def correlation(prefix: str = "") -> Column:
    """Pearson r from moment columns; NULL when either variance is 0 or undefined."""
    return safe_ratio(
        F.col(f"{prefix}cov_xy"),
        F.sqrt(F.col(f"{prefix}var_x") * F.col(f"{prefix}var_y")),
    )


def ols_slope(prefix: str = "") -> Column:
    """Least-squares slope of y on x; NULL when x is constant or there are no rows."""
    return safe_ratio(F.col(f"{prefix}cov_xy"), F.col(f"{prefix}var_x"))


def ols_intercept(prefix: str = "") -> Column:
    return F.col(f"{prefix}mean_y") - ols_slope(prefix) * F.col(f"{prefix}mean_x")


def line_fit(df: DataFrame, x: str = DISTANCE, y: str = FARE, by: list[str] | None = None) -> DataFrame:
    """n, r, slope and intercept of the least-squares line of y on x, optionally per group."""
    aggs = moment_aggregates(x, y)
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(*aggs)
    return out.select(
        *(by or []),
        F.col("n").cast("bigint").alias("n"),
        correlation().alias("r"),
        ols_slope().alias("slope"),
        ols_intercept().alias("intercept"),
    )


def distance_fare_relation(cleaned: DataFrame) -> DataFrame:
    """Correlation and least-squares line of fare on distance over plausible trips."""
    return line_fit(cleaned.where(plausible_trip()))


def confidence_band(
    df: DataFrame,
    x: str = DISTANCE,
    y: str = FARE,
    points: int = 100,
    z: float = Z_95,
) -> DataFrame:
    """Normal-theory confidence band of the least-squares line at evenly spaced x.

    ``fit ± z·s·sqrt(1/n + (x − x̄)²/Sxx)`` with ``s² = (Syy − Sxy²/Sxx)/(n − 2)``.
    The band is computed from one aggregate row exploded into ``points`` rows,
    so no data row is touched twice. No rows when n < 3 or Sxx = 0.
    """
    stats = df.agg(*moment_aggregates(x, y))
    n = F.col("n").cast("double")
    sxx = F.col("var_x") * n
    syy = F.col("var_y") * n
    sxy = F.col("cov_xy") * n
    slope = ols_slope()
    intercept = ols_intercept()
    step = safe_ratio(F.col("max_x") - F.col("min_x"), F.lit(float(points - 1))) if points > 1 else F.lit(0.0)
    band = (
        stats.where((F.col("n") >= 3) & (F.col("var_x") > 0))
        .withColumns(
            {
                "slope": slope,
                "intercept": intercept,
                "s": F.sqrt(F.greatest((syy - sxy * sxy / sxx) / (n - F.lit(2.0)), F.lit(0.0))),
                "sxx": sxx,
                "step": step,
            }
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn("x", F.col("min_x") + F.col("point").cast("double") * F.col("step"))
        .withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
        .withColumn(
            "half",
            F.lit(z)
            * F.col("s")
            * F.sqrt(F.lit(1.0) / n + (F.col("x") - F.col("mean_x")) ** 2 / F.col("sxx")),
        )
    )
    return band.select(
        F.col("point").cast("int").alias("point"),
        F.col("x").alias(x),
        "fit",
        (F.col("fit") - F.col("half")).alias("lower"),
        (F.col("fit") + F.col("half")).alias("upper"),
    ).orderBy("point")


def distance_fare_band(cleaned: DataFrame, points: int = 100) -> DataFrame:
    """95% band of the fare-on-distance line over plausible trips."""
    return confidence_band(cleaned.where(plausible_trip()), points=points)


def trend_with_sample(df: DataFrame, sampled: Column, x: str = DISTANCE, y: str = FARE) -> DataFrame:
    """n and r over all rows, and the line over the rows where ``sampled`` holds.

    Both sets of moments come from the same single aggregate.
    """
    xs = F.when(sampled, F.col(x))
    ys = F.when(sampled, F.col(y))
    aggs = moment_aggregates(x, y) + [
        F.count_if(sampled).alias("s_n"),
        F.avg(xs).alias("s_mean_x"),
        F.avg(ys).alias("s_mean_y"),
        F.var_pop(xs).alias("s_var_x"),
        F.covar_pop(xs, ys).alias("s_cov_xy"),
    ]
    return df.agg(*aggs).select(
        F.col("n").cast("bigint").alias("n"),
        correlation().alias("r"),
        F.col("s_n").cast("bigint").alias("sample_n"),
        ols_slope("s_").alias("slope"),
        ols_intercept("s_").alias("intercept"),
    )

