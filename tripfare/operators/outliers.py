"""Tukey fences and sequential outlier removal.

Fences are computed one column after another, each on the rows the earlier
fences kept, and brought to the driver as plain numbers. Every consumer then
filters with the same literals: a quantile sketch recomputed lazily could
hand the training and test sides different fences, and a lazy plan would
double with every column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.functions.columns import is_present
from tripfare.schema import DISTANCE, FARE

# Tukey's multiplier of the interquartile range.
TUKEY_K = 1.5
# Rank error of the quartile sketch, as a fraction of the rows.
QUARTILE_RELATIVE_ERROR = 0.01
# Sketch accuracy of the brackets within which exact quartiles are counted.
BRACKET_ACCURACY = 10_000


@dataclass(frozen=True)
class Fence:
    step: int
    column_name: str
    rows_in: int
    q1: float
    q3: float
    lower: float
    upper: float


def _brackets(column: str) -> Column:
    """Sketched values just below and above each quartile; the exact quartiles lie between them."""
    slack = 2.0 / BRACKET_ACCURACY
    ranks = [0.25 - slack, 0.25 + slack, 0.75 - slack, 0.75 + slack]
    return F.percentile_approx(F.col(column).cast("double"), ranks, BRACKET_ACCURACY)


def _moved_to_brackets(column: str, bounds: list[Column]) -> Column:
    """``column`` with values outside the brackets moved to the nearest bound, or to minus infinity below the first.

    That changes neither quartile, and the exact aggregate's buffers hold only
    the distinct values inside the brackets.
    """
    low1, high1, low3, high3 = bounds
    value = F.col(column).cast("double")
    return (
        F.when(value < low1, F.lit(float("-inf")))
        .when(value <= high1, value)
        .when(value < low3, high1)
        .otherwise(F.least(value, high3))
    )


def _exact_quartiles(column: str) -> Column:
    return F.array(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{column}`)").cast("double") for p in (0.25, 0.75)])


def quartiles(
    df: DataFrame, column: str, exact: bool = False, relative_error: float = QUARTILE_RELATIVE_ERROR
) -> tuple[int, float | None, float | None]:
    """Row count and first and third quartiles of ``column``.

    Quartiles are actual values. Exact mode gives the smallest value with at
    least 25% (75%) of the values at or below it, in two passes: a fine sketch
    brackets each quartile, then the values inside the brackets are counted.
    Otherwise one pass builds a Greenwald-Khanna sketch with rank error at most
    ``relative_error`` times the row count.
    """
    values = df.where(is_present(column))
    if exact:
        bounds = values.agg(_brackets(column)).first()[0]
        if bounds is None:
            return 0, None, None
        values = values.select(_moved_to_brackets(column, [F.lit(b) for b in bounds]).alias(column))
        q = _exact_quartiles(column)
    else:
        accuracy = max(1, int(round(1.0 / relative_error)))
        q = F.percentile_approx(F.col(column).cast("double"), [0.25, 0.75], accuracy)
    row = values.agg(F.count(F.lit(1)).alias("m"), q.alias("q")).first()
    if row is None or row["m"] == 0:
        return 0, None, None
    return int(row["m"]), float(row["q"][0]), float(row["q"][1])


def tukey_fence(q1: float, q3: float, k: float = TUKEY_K) -> tuple[float, float]:
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def inside(df: DataFrame, fence: Fence) -> DataFrame:
    """Rows whose value lies within the closed fence; NULL never passes."""
    c = F.col(fence.column_name)
    return df.where(c.between(F.lit(fence.lower), F.lit(fence.upper)) & ~F.isnan(c))


def sequential_fences(
    df: DataFrame,
    columns: tuple[str, ...] = (FARE, DISTANCE),
    k: float = TUKEY_K,
    exact: bool = False,
    relative_error: float = QUARTILE_RELATIVE_ERROR,
) -> list[Fence]:
    """Fences of each column in turn, each over the rows the previous ones kept.

    One aggregation pass per column. Returns no fences for empty input.
    """
    fences: list[Fence] = []
    current = df
    for step, column in enumerate(columns, start=1):
        m, q1, q3 = quartiles(current, column, exact, relative_error)
        if m == 0:
            break
        lower, upper = tukey_fence(q1, q3, k)
        fence = Fence(step, column, m, q1, q3, lower, upper)
        fences.append(fence)
        current = inside(current, fence)
    return fences


def group_fences(df: DataFrame, by: str, column: str, k: float = TUKEY_K) -> DataFrame:
    """(``by``, lower, upper): the fence of each group, from exact quartiles of ``column``.

    Groups must be few enough for a broadcast: a shuffle by group would bring all
    rows of the largest one to one task.
    """
    values = df.where(is_present(column))
    brackets = values.groupBy(by).agg(_brackets(column).alias("_bounds"))
    moved = _moved_to_brackets(column, [F.col("_bounds")[i] for i in range(4)])
    found = values.join(F.broadcast(brackets), by).select(by, moved.alias("_moved")).groupBy(by).agg(_exact_quartiles("_moved").alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    margin = F.lit(k) * (q3 - q1)
    return found.select(by, (q1 - margin).alias("lower"), (q3 + margin).alias("upper"))


def inside_group_fences(df: DataFrame, by: str, column: str, k: float = TUKEY_K) -> DataFrame:
    """Rows inside the fence of their own group, from exact quartiles of ``column`` per ``by``."""
    fences = group_fences(df, by, column, k).select(by, F.struct("lower", "upper").alias("_fence"))
    inside_own = F.col(column).between(F.col("_fence.lower"), F.col("_fence.upper"))
    return df.where(is_present(column)).join(F.broadcast(fences), by).where(inside_own).drop("_fence")


def apply_fences(df: DataFrame, fences: list[Fence]) -> DataFrame:
    """Rows inside every fence, values unchanged."""
    for fence in fences:
        df = inside(df, fence)
    return df


def fences_frame(df: DataFrame, fences: list[Fence]) -> DataFrame:
    """Fences as a table with the rows kept after each step.

    The rows kept by step i are the rows step i + 1 started from, so only the
    last step needs a count of its own.
    """
    spark = df.sparkSession
    rows = []
    for i, f in enumerate(fences):
        if i + 1 < len(fences):
            kept = fences[i + 1].rows_in
        else:
            kept = apply_fences(df, fences).count()
        rows.append((f.step, f.column_name, f.q1, f.q3, f.lower, f.upper, kept))
    schema = "step int, column_name string, q1 double, q3 double, lower double, upper double, rows_kept bigint"
    return spark.createDataFrame(rows, schema)
