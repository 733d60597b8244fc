"""Grading of a model's fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripfare.functions.columns import col

# R² thresholds for the verdict: at least 0.7 is good, at least 0.5 acceptable.
GOOD_R2 = 0.7
ACCEPTABLE_R2 = 0.5


def fit_verdict(r2: str | Column, good: float = GOOD_R2, acceptable: float = ACCEPTABLE_R2) -> Column:
    """'good', 'acceptable' or 'poor'; NULL and NaN grade 'poor'.

    Spark orders NaN above every number, so NaN is tested first.
    """
    r2 = col(r2)
    usable = r2.isNotNull() & ~F.isnan(r2)
    return (
        F.when(usable & (r2 >= F.lit(good)), F.lit("good"))
        .when(usable & (r2 >= F.lit(acceptable)), F.lit("acceptable"))
        .otherwise(F.lit("poor"))
    )


def explained_pct(r2: str | Column) -> Column:
    """Share of variance explained, in percent."""
    return col(r2) * F.lit(100.0)
