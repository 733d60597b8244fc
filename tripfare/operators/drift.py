"""How far each column's values in a month lie from those of a base month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.functions.columns import nan_to_null, safe_ratio
from tripfare.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, RATE_CODE, TRIP_SCHEMA

#: Columns whose values are names: their order means nothing.
CODE_COLUMNS = ("VendorID", RATE_CODE, "store_and_fwd_flag", PICKUP_ZONE, DROPOFF_ZONE, "payment_type")
#: Columns whose values are amounts.
AMOUNT_COLUMNS = tuple(f.name for f in TRIP_SCHEMA if f.name not in (*CODE_COLUMNS, "trip_id", PICKUP, DROPOFF))


def _value(name: str) -> F.Column:
    """(column_name, code, amount) of one column; both values are NULL where it is NULL or NaN."""
    is_code = name in CODE_COLUMNS
    value = F.col(name)
    if isinstance(TRIP_SCHEMA[name].dataType, T.DoubleType):
        value = nan_to_null(name) + F.lit(0.0)  # turns -0.0 into 0.0, which is the same code
    return F.struct(
        F.lit(name).alias("column_name"),
        (value if is_code else F.lit(None)).cast("string").alias("code"),
        (F.lit(None) if is_code else value).cast("double").alias("amount"),
    )


def monthly_drift(trips: DataFrame, base_month: str) -> DataFrame:
    """Missing values and distance from ``base_month`` for each other pickup month and column.

    For codes, ``distance`` is half the summed difference of the values' shares.
    For amounts it is the greatest difference between the two months' shares of
    values up to any amount. Both run from 0 (alike) to 1; a month without
    values gives NULL. Records without a pickup time are left out.

    Records are counted per month and distinct value first. The windows order
    those counts, so their size depends on how many values a column can take.
    """
    values = F.inline(F.array(*[_value(c) for c in (*CODE_COLUMNS, *AMOUNT_COLUMNS)]))
    month = F.trunc(F.to_date(PICKUP), "month")
    counts = trips.where(F.col(PICKUP).isNotNull()).select(month.alias("month"), values)
    counts = counts.groupBy("month", "column_name", "code", "amount").agg(F.count(F.lit(1)).alias("rows"))

    present = F.col("code").isNotNull() | F.col("amount").isNotNull()
    in_base = F.col("month") == F.lit(base_month).cast("date")
    counts = counts.withColumns(
        {
            "n": F.when(present, F.col("rows")).otherwise(0),
            "base_rows": F.when(in_base, F.col("rows")).otherwise(0),
            "base_n": F.when(present & in_base, F.col("rows")).otherwise(0),
        }
    )
    column, one_month = Window.partitionBy("column_name"), Window.partitionBy("column_name", "month")
    same_value = Window.partitionBy("column_name", "amount", "code")
    counts = counts.withColumns(
        {
            "share": safe_ratio(F.col("n"), F.sum("n").over(one_month)),
            "base_share": safe_ratio(F.sum("base_n").over(same_value), F.sum("base_n").over(column)),
            # Ordered by amount, equal amounts of all months count together.
            "up_to": safe_ratio(F.sum("n").over(one_month.orderBy("amount")), F.sum("n").over(one_month)),
            "base_up_to": safe_ratio(F.sum("base_n").over(column.orderBy("amount")), F.sum("base_n").over(column)),
            "base_missing_share": safe_ratio(
                F.sum(F.col("base_rows") - F.col("base_n")).over(column), F.sum("base_rows").over(column)
            ),
        }
    )
    # Between two amounts of the month its own share stands still, so the gap is widest at an amount or just below one.
    at, below = F.col("up_to") - F.col("base_up_to"), F.col("up_to") - F.col("share") - F.col("base_up_to") + F.col("base_share")
    more = F.col("share") - F.col("base_share")
    return (
        counts.where(~in_base)
        .groupBy("month", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum(F.col("rows") - F.col("n")) / F.sum("rows")).alias("missing_share"),
            F.first("base_missing_share").alias("base_missing_share"),
            F.when(
                F.col("column_name").isin(*CODE_COLUMNS), F.sum(F.when(present & (more > 0), more).when(present & (more <= 0), 0.0))
            )
            .otherwise(F.max(F.when(present, F.greatest(F.abs(at), F.abs(below)))))
            .alias("distance"),
        )
    )
