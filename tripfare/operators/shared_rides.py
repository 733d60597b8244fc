"""How many rides a route needs if passengers who leave within minutes of each other share a taxi."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.schema import DROPOFF_ZONE, PICKUP, PICKUP_ZONE

ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)


def _ride_length(order: Window, wait: Column, seats: int) -> Column:
    """Trips in the ride that the current trip would start: those right after it that still fit, and itself."""
    length, fits, passengers = F.lit(1), F.lit(True), F.col("passengers")
    for ahead in range(1, seats):
        passengers = passengers + F.lead("passengers", ahead).over(order)
        in_time = F.lead(PICKUP, ahead).over(order) <= F.col(PICKUP) + wait
        fits = fits & F.coalesce(in_time & (passengers <= seats), F.lit(False))
        length = length + fits.cast("int")
    return length


def _seat(ride: Column, length: Column) -> Column:
    """The running counts after one more trip: it joins the ride under way, or starts one of ``length`` trips."""
    starts = ride["left"] == 0
    return F.struct(
        F.when(starts, length - 1).otherwise(ride["left"] - 1).alias("left"),
        (ride["rides"] + starts.cast("long")).alias("rides"),
        (ride["shared"] + F.when(starts & (length > 1), length).otherwise(F.lit(0))).alias("shared"),
    )


def _counts(left: int) -> Column:
    return F.struct(*[F.lit(v).cast("long").alias(n) for n, v in (("left", left), ("rides", 0), ("shared", 0))])


def shared_ride_potential(cleaned: DataFrame, wait_minutes: int = 5, seats: int = 4) -> DataFrame:
    """Trips, rides and trips in shared rides of each route, when every trip joins the latest ride if it can.

    Trips are taken by pickup time, then id; each id counts once. A trip joins
    if it starts at most ``wait_minutes`` after the ride's first and all
    passengers fit into ``seats``. An unknown or zero passenger count is one.

    Who joins depends on every trip before, yet no task sees a whole route. A
    ride takes at most ``seats - 1`` trips over into the next stretch of time, so
    each stretch is counted once for every such number, and a route then only
    links its stretches.
    """
    if seats < 1 or wait_minutes < 0:
        raise ValueError("seats must be positive and wait_minutes not negative")
    wait = F.make_dt_interval(mins=F.lit(wait_minutes))
    stretch_seconds = max(3600, wait_minutes * 60 + 1)
    passengers = F.when(F.col("passenger_count") > 0, F.col("passenger_count")).otherwise(1).cast("long")
    trips = cleaned.select("trip_id", *ROUTE, PICKUP, passengers.alias("passengers")).distinct()

    second = F.unix_timestamp(PICKUP)
    own = F.floor(second / stretch_seconds)
    # The first minutes of a stretch are also read with the one before, whose rides may reach into them.
    early = second - own * stretch_seconds <= wait_minutes * 60
    seen_in = F.when(early, F.array(own, own - 1)).otherwise(F.array(own))
    rows = trips.withColumn("own", own).withColumn("stretch", F.explode(seen_in))
    order = Window.partitionBy(*ROUTE, "stretch").orderBy(PICKUP, "trip_id")
    rows = rows.select(
        *ROUTE, "stretch", "own", F.row_number().over(order).alias("place"), _ride_length(order, wait, seats).cast("long").alias("length")
    )
    stretches = (
        rows.where("own = stretch")
        .groupBy(*ROUTE, "stretch")
        .agg(F.array_sort(F.collect_list(F.struct("place", "length"))).alias("trips"))
        .select(
            *ROUTE,
            "stretch",
            F.size("trips").alias("trip_count"),
            F.aggregate(
                "trips",
                F.array(*[_counts(taken) for taken in range(seats)]),
                lambda states, trip: F.transform(states, lambda ride: _seat(ride, trip["length"])),
            ).alias("by_taken"),
        )
    )

    def link(total: Column, stretch: Column) -> Column:
        here = F.get(stretch["by_taken"], total["left"].cast("int"))
        return F.struct(
            here["left"].alias("left"), (total["rides"] + here["rides"]).alias("rides"), (total["shared"] + here["shared"]).alias("shared")
        )

    routes = stretches.groupBy(*ROUTE).agg(
        F.sum("trip_count").alias("trip_count"), F.array_sort(F.collect_list(F.struct("stretch", "by_taken"))).alias("stretches")
    )
    total = F.aggregate("stretches", _counts(0), link)
    return routes.withColumn("total", total).select(
        *ROUTE, "trip_count", F.col("total.rides").alias("ride_count"), F.col("total.shared").alias("shared_trip_count")
    )
