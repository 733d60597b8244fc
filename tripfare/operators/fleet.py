"""How many taxis are on the road at once, and what a trip would be quoted before it starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.schema import DROPOFF, DROPOFF_ZONE, FARE, PICKUP, PICKUP_ZONE

#: Trips that last longer are taken for meters left running.
LONGEST_TRIP_MINUTES = 24 * 60

HOUR = 3600


def _wall_clock(hours: Column) -> Column:
    """The wall-clock time that many hours after the start of 1970."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=hours.cast("int"))


def taxis_in_use(cleaned: DataFrame) -> DataFrame:
    """Trips under way in each clock hour: how many in all, at most at once, and on average.

    A trip is under way from its pickup up to, but not including, its dropoff.
    Each trip id counts once; trips without a positive duration or over a day
    are left out, as are hours without a trip.

    A trip is cut at the full hours, so every hour is counted by itself. The
    running count sees at most one row per second of an hour, not one per trip.
    """
    trips = cleaned.where(F.col("duration_minutes").between(0, LONGEST_TRIP_MINUTES) & (F.col("duration_minutes") > 0))
    trips = trips.select("trip_id", F.unix_timestamp(PICKUP).alias("start"), F.unix_timestamp(DROPOFF).alias("end")).distinct()
    hour = F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR)))
    parts = trips.withColumn("hour", hour).select(
        "hour",
        F.greatest(F.col("start") - F.col("hour") * HOUR, F.lit(0)).alias("from"),
        F.least(F.col("end") - F.col("hour") * HOUR, F.lit(HOUR)).alias("to"),
    )
    begins = F.struct(F.col("from").alias("second"), F.lit(1).alias("begun"), F.lit(0).alias("over"))
    ends = F.struct(F.col("to").alias("second"), F.lit(0).alias("begun"), F.lit(1).alias("over"))
    changes = parts.select("hour", F.inline(F.array(begins, ends))).groupBy("hour", "second").agg(
        F.sum("begun").alias("begun"), F.sum("over").alias("over")
    )
    so_far = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.withColumn("under_way", F.sum(F.col("begun") - F.col("over")).over(so_far))
        .groupBy("hour")
        .agg(
            F.sum("begun").alias("trip_count"),
            F.max("under_way").alias("peak"),
            (F.sum(F.col("second") * (F.col("over") - F.col("begun"))) / F.lit(float(HOUR))).alias("average"),
        )
        .select(_wall_clock(F.col("hour")).alias("hour_start"), "trip_count", "peak", "average")
    )


def quote_table(history: DataFrame) -> DataFrame:
    """(basis, zones, pickup_hour, trips, quoted_fare, quoted_minutes): medians of past trips by ever wider groups.

    ``basis`` is 'route_hour', 'route', 'pickup_zone' or 'all'; columns that a
    group does not tell apart are NULL. All four come from one pass, and a
    group's buffer holds its distinct fares and durations, not its trips.
    """
    level = F.grouping_id()
    basis = F.when(level == 0, "route_hour").when(level == 1, "route").when(level == 3, "pickup_zone").otherwise("all")
    return history.rollup(PICKUP_ZONE, DROPOFF_ZONE, "pickup_hour").agg(
        basis.alias("basis"),
        F.count(F.lit(1)).alias("trips"),
        F.percentile(FARE, F.lit(0.5)).alias("quoted_fare"),
        F.percentile("duration_minutes", F.lit(0.5)).alias("quoted_minutes"),
    )


def quote_trips(trips: DataFrame, quotes: DataFrame, min_trips: int) -> DataFrame:
    """Each trip with its quote from the narrowest group of at least ``min_trips`` past trips.

    The group of all past trips serves the rest, however small. Without past
    trips the quote is NULL.
    """
    quote = F.struct("quoted_fare", "quoted_minutes", "basis")
    found = []
    for basis, keys in (
        ("route_hour", [PICKUP_ZONE, DROPOFF_ZONE, "pickup_hour"]),
        ("route", [PICKUP_ZONE, DROPOFF_ZONE]),
        ("pickup_zone", [PICKUP_ZONE]),
    ):
        enough = quotes.where((F.col("basis") == basis) & (F.col("trips") >= min_trips))
        trips = trips.join(enough.select(*keys, quote.alias(f"by_{basis}")), keys, "left")
        found.append(F.col(f"by_{basis}"))
    everything = quotes.where("basis = 'all'").agg(F.first(quote)).scalar()
    return trips.withColumn("quote", F.coalesce(*found, everything)).select(
        "trip_id",
        "quote.quoted_fare",
        "quote.quoted_minutes",
        F.coalesce("quote.basis", F.lit("all")).alias("basis"),
        FARE,
        "duration_minutes",
    )
