"""Demand reports over cleaned trips: by hour, weekday, date, month and zone.

Each report is a grouped aggregate with Spark's partial (map-side) then
final aggregation, so a hot key such as the busiest pickup zone costs one
partial row per task, not a skewed shuffle. Lookups are joined after the
aggregation, so the join touches one row per group, not per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfare.functions.columns import positive, safe_ratio
from tripfare.operators.cleaning import valid_trip
from tripfare.operators.stats import line_fit, plausible_trip
from tripfare.schema import DISTANCE, DROPOFF, DROPOFF_ZONE, FARE, PICKUP, PICKUP_ZONE, RATE_CODE

CARD_PAYMENT = 1
FLAT_RATE_CODE = 2.0
AIRPORT_SERVICE_ZONES = ("Airports", "FAR")


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


def hourly_demand(cleaned: DataFrame) -> DataFrame:
    """Trips and average fare per pickup hour, hours without trips absent, by hour."""
    return (
        cleaned.groupBy("pickup_hour")
        .agg(_count().alias("trip_count"), F.avg(FARE).alias("avg_fare"))
        .orderBy("pickup_hour")
    )


def hourly_demand_by_weekday(cleaned: DataFrame) -> DataFrame:
    """Trips, average fare and duration per weekday and pickup hour."""
    return cleaned.groupBy("pickup_day_of_week", "pickup_hour").agg(
        _count().alias("trip_count"),
        F.avg(FARE).alias("avg_fare"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )


def daily_demand(cleaned: DataFrame) -> DataFrame:
    """Trips, fare takings, total takings and average distance per pickup date."""
    return cleaned.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        _count().alias("trip_count"),
        F.sum(FARE).alias("fare_total"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg(DISTANCE).alias("avg_distance"),
    )


def monthly_summary(cleaned: DataFrame) -> DataFrame:
    """Per pickup month: trips, takings, average fare, card tip share, average duration."""
    card = F.col("payment_type") == F.lit(CARD_PAYMENT)
    return cleaned.groupBy(F.trunc(F.to_date(PICKUP), "month").alias("month")).agg(
        _count().alias("trip_count"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg(FARE).alias("avg_fare"),
        safe_ratio(F.sum(F.when(card, F.col("tip_amount"))), F.sum(F.when(card, F.col(FARE)))).alias(
            "card_tip_share"
        ),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )


def rolling_demand(cleaned: DataFrame, days: int = 7) -> DataFrame:
    """Daily trip counts with the trailing ``days``-day total and average.

    Calendar days define the window, so a day without trips counts as 0.
    Each day's count is sent to the ``days`` dates whose windows contain it
    (its own date among them) and summed there in one aggregate over the
    daily counts: no single-task window over the date range, and no second
    pass over the trips. Dates reached only by the spread have no trips of
    their own and are dropped.
    """
    daily = cleaned.groupBy(F.to_date(PICKUP).alias("day")).agg(_count().alias("n"))
    spread = daily.select(
        "day", "n", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset")
    ).select(F.date_add("day", F.col("offset")).alias("pickup_date"), "n", (F.col("offset") == 0).alias("own"))
    total = f"trips_{days}d"
    return (
        spread.groupBy("pickup_date")
        .agg(
            F.sum(F.when(F.col("own"), F.col("n"))).cast("bigint").alias("trip_count"),
            F.sum("n").cast("bigint").alias(total),
        )
        .where(F.col("trip_count").isNotNull())
        .select("pickup_date", "trip_count", total, (F.col(total) / F.lit(float(days))).alias(f"avg_{days}d"))
    )


def zone_demand(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, share, average fare and distance per pickup zone, with borough and name."""
    per_zone = cleaned.groupBy(PICKUP_ZONE).agg(
        _count().alias("trip_count"),
        F.avg(FARE).alias("avg_fare"),
        F.avg(DISTANCE).alias("avg_distance"),
    )
    # one row per zone id, so the total is a window over a few hundred rows
    per_zone = per_zone.withColumn(
        "share", F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy())
    )
    names = zones.select(F.col("LocationID").alias(PICKUP_ZONE), "Borough", "Zone")
    return per_zone.join(names, PICKUP_ZONE, "left").select(
        PICKUP_ZONE, "Borough", "Zone", "trip_count", "share", "avg_fare", "avg_distance"
    )


def top_routes(cleaned: DataFrame, zones: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest pickup-dropoff zone pairs, ranked, with zone names.

    The ranking is Spark's distributed top-k (each task keeps its best ``n``).
    """
    pairs = cleaned.groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(
        _count().alias("trip_count"),
        F.avg(FARE).alias("avg_fare"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )
    order = [F.col("trip_count").desc(), F.col(PICKUP_ZONE).asc(), F.col(DROPOFF_ZONE).asc()]
    top = pairs.orderBy(*order).limit(n)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = zones.select("LocationID", "Zone")
    pu = names.select(F.col("LocationID").alias(PICKUP_ZONE), F.col("Zone").alias("pickup_zone"))
    do = names.select(F.col("LocationID").alias(DROPOFF_ZONE), F.col("Zone").alias("dropoff_zone"))
    return (
        top.join(pu, PICKUP_ZONE, "left")
        .join(do, DROPOFF_ZONE, "left")
        .select(
            "rank",
            PICKUP_ZONE,
            DROPOFF_ZONE,
            "pickup_zone",
            "dropoff_zone",
            "trip_count",
            "avg_fare",
            "avg_duration_minutes",
        )
        .orderBy("rank")
    )


def borough_flows(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, average fare and distance between pickup and dropoff boroughs.

    Trips are first reduced to zone pairs (at most zones² rows), which are then
    mapped to boroughs and re-aggregated from sums and counts.
    """
    pairs = cleaned.groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(
        _count().alias("n"), F.sum(FARE).alias("fare_sum"), F.sum(DISTANCE).alias("dist_sum")
    )
    boroughs = zones.select("LocationID", "Borough")
    pu = boroughs.select(F.col("LocationID").alias(PICKUP_ZONE), F.col("Borough").alias("pickup_borough"))
    do = boroughs.select(F.col("LocationID").alias(DROPOFF_ZONE), F.col("Borough").alias("dropoff_borough"))
    return (
        pairs.join(pu, PICKUP_ZONE, "left")
        .join(do, DROPOFF_ZONE, "left")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("n").cast("bigint").alias("trip_count"),
            (F.sum("fare_sum") / F.sum("n")).alias("avg_fare"),
            (F.sum("dist_sum") / F.sum("n")).alias("avg_distance"),
        )
    )


def top_pickup_zones_per_hour(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` pickup zones with most trips in each hour, with their share of the hour."""
    counts = cleaned.groupBy("pickup_hour", PICKUP_ZONE).agg(_count().alias("trip_count"))
    by_hour = Window.partitionBy("pickup_hour")
    ranked = counts.withColumns(
        {
            "rank": F.row_number()
            .over(by_hour.orderBy(F.col("trip_count").desc(), F.col(PICKUP_ZONE).asc()))
            .cast("int"),
            "share": F.col("trip_count") / F.sum("trip_count").over(by_hour),
        }
    )
    return ranked.where(F.col("rank") <= n).select(
        "pickup_hour", "rank", PICKUP_ZONE, "trip_count", "share"
    )


def zone_hour_demand(cleaned: DataFrame) -> DataFrame:
    """Trips and average fare per pickup zone and hour."""
    return cleaned.groupBy(PICKUP_ZONE, "pickup_hour").agg(
        _count().alias("trip_count"), F.avg(FARE).alias("avg_fare")
    )


def airport_trip_summary(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from or to airport zones, per direction and airport.

    A trip starting at an airport counts as 'from_airport' there; otherwise a
    trip ending at one counts as 'to_airport'. The airport list is small enough
    for Spark to broadcast, so trips are not shuffled for the lookup.
    """
    airports = zones.where(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES)).select("LocationID")
    pu = airports.select(F.col("LocationID").alias("pu_airport"))
    do = airports.select(F.col("LocationID").alias("do_airport"))
    tagged = (
        cleaned.join(pu, F.col(PICKUP_ZONE) == F.col("pu_airport"), "left")
        .join(do, F.col(DROPOFF_ZONE) == F.col("do_airport"), "left")
        .withColumns(
            {
                "direction": F.when(F.col("pu_airport").isNotNull(), F.lit("from_airport")).when(
                    F.col("do_airport").isNotNull(), F.lit("to_airport")
                ),
                "LocationID": F.coalesce(F.col("pu_airport"), F.col("do_airport")),
            }
        )
        .where(F.col("direction").isNotNull())
    )
    return tagged.groupBy("direction", "LocationID").agg(
        _count().alias("trip_count"),
        F.avg(FARE).alias("avg_fare"),
        F.avg(DISTANCE).alias("avg_distance"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.sum("airport_fee").alias("airport_fee_total"),
        F.count_if(F.col(RATE_CODE) == F.lit(FLAT_RATE_CODE)).cast("bigint").alias("flat_rate_trips"),
    )


def fare_by_rate_code(cleaned: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Trips, fare statistics and distance per rate code, with its description."""
    stats = cleaned.groupBy(RATE_CODE).agg(
        _count().alias("trip_count"),
        F.avg(FARE).alias("avg_fare"),
        F.min(FARE).alias("min_fare"),
        F.max(FARE).alias("max_fare"),
        F.median(FARE).cast("double").alias("median_fare"),
        F.avg(DISTANCE).alias("avg_distance"),
    )
    desc = rate_codes.select(F.col("RatecodeID").cast("double").alias(RATE_CODE), "rate_code_desc")
    return stats.join(desc, RATE_CODE, "left").select(
        RATE_CODE, "rate_code_desc", "trip_count", "avg_fare", "min_fare", "max_fare", "median_fare", "avg_distance"
    )


def payment_mix(raw: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Share of trips, takings and card tip rate per payment type, over raw records."""
    tipped = F.col("tip_amount").isNotNull() & F.col(FARE).isNotNull() & (F.col(FARE) > 0)
    stats = raw.groupBy("payment_type").agg(
        _count().alias("trip_count"),
        F.sum("total_amount").alias("total_amount_sum"),
        safe_ratio(F.sum(F.when(tipped, F.col("tip_amount"))), F.sum(F.when(tipped, F.col(FARE)))).alias(
            "tip_rate"
        ),
    )
    stats = stats.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy()))
    desc = payment_types.select("payment_type", "payment_desc")
    return stats.join(desc, "payment_type", "left").select(
        "payment_type", "payment_desc", "trip_count", "share", "total_amount_sum", "tip_rate"
    )


def tip_rate_by_hour(cleaned: DataFrame) -> DataFrame:
    """Card trips, tip as a share of fare, and share of zero tips, per pickup hour."""
    card = cleaned.where(F.col("payment_type") == F.lit(CARD_PAYMENT))
    return card.groupBy("pickup_hour").agg(
        _count().alias("card_trips"),
        safe_ratio(F.sum("tip_amount"), F.sum(FARE)).alias("tip_rate"),
        (F.count_if(F.col("tip_amount") == 0) / F.count(F.lit(1))).alias("zero_tip_share"),
    )


def tip_rate_by_zone(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Card trips, tip as a share of fare and share of zero tips per pickup zone, with its name."""
    card = cleaned.where(F.col("payment_type") == F.lit(CARD_PAYMENT))
    per_zone = card.groupBy(PICKUP_ZONE).agg(
        _count().alias("card_trips"),
        safe_ratio(F.sum("tip_amount"), F.sum(FARE)).alias("tip_rate"),
        (F.count_if(F.col("tip_amount") == 0) / F.count(F.lit(1))).alias("zero_tip_share"),
    )
    names = zones.select(F.col("LocationID").alias(PICKUP_ZONE), "Borough", "Zone")
    return per_zone.join(names, PICKUP_ZONE, "left").select(
        PICKUP_ZONE, "Borough", "Zone", "card_trips", "tip_rate", "zero_tip_share"
    )


def fare_per_minute_by_hour(cleaned: DataFrame) -> DataFrame:
    """Fare per minute of plausible, positive-duration trips per pickup hour.

    The time side of the meter, next to fare per mile: how much a minute in
    the cab costs at each hour of the day.
    """
    rows = cleaned.where(plausible_trip() & positive("duration_minutes"))
    return rows.groupBy("pickup_hour").agg(
        _count().alias("trip_count"),
        safe_ratio(F.sum(FARE), F.sum("duration_minutes")).alias("fare_per_minute"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )


def fare_per_mile_by_zone(cleaned: DataFrame) -> DataFrame:
    """Fare per mile and average speed of plausible, positive-duration trips per pickup zone."""
    rows = cleaned.where(plausible_trip() & positive("duration_minutes"))
    return rows.groupBy(PICKUP_ZONE).agg(
        _count().alias("trip_count"),
        safe_ratio(F.sum(FARE), F.sum(DISTANCE)).alias("fare_per_mile"),
        safe_ratio(F.sum(DISTANCE), F.sum("duration_minutes") / F.lit(60.0)).alias("avg_mph"),
    )


def distance_fare_by_hour(cleaned: DataFrame) -> DataFrame:
    """n, correlation and least-squares line of fare on distance per pickup hour."""
    return line_fit(cleaned.where(plausible_trip()), by=["pickup_hour"])


def _fare_ranks(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup zone and fare, with ``rank``: the zone's share of trips at or below that fare.

    Trips are counted per distinct fare before any ordering, so a zone that
    holds a large share of all trips brings no more rows than it has fares.
    """
    zone = Window.partitionBy(PICKUP_ZONE)
    counts = cleaned.groupBy(PICKUP_ZONE, FARE).agg(_count().alias("n"))
    up_to = F.sum("n").over(zone.orderBy(FARE))
    return counts.withColumn("rank", up_to / F.sum("n").over(zone))


def _fare_at(p: float) -> F.Column:
    """The smallest fare with at least the share ``p`` of the zone's fares at or below it."""
    return F.min(F.when(F.col("rank") >= p, F.col(FARE))).cast("double")


def fare_distribution_by_zone(cleaned: DataFrame) -> DataFrame:
    """Exact fare quartiles and mean per pickup zone."""
    return _fare_ranks(cleaned).groupBy(PICKUP_ZONE).agg(
        F.sum("n").alias("trip_count"),
        _fare_at(0.25).alias("q1"),
        _fare_at(0.5).alias("median"),
        _fare_at(0.75).alias("q3"),
        (F.sum(F.col(FARE) * F.col("n")) / F.sum("n")).alias("avg_fare"),
    )


# --- approximate aggregates ----------------------------------------------------

# Sketch accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 1000


def fare_quantiles_by_hour(cleaned: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact trip count and sketched 25/50/75/90th fare percentiles per pickup hour."""
    q = F.percentile_approx(FARE, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        cleaned.groupBy("pickup_hour")
        .agg(_count().alias("trip_count"), q.alias("q"))
        .select(
            "pickup_hour",
            "trip_count",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            F.col("q")[3].alias("p90"),
        )
    )


def median_fare_by_zone(cleaned: DataFrame) -> DataFrame:
    """Trip count and median fare per pickup zone.

    The median is exact: fares repeat so often that counting them costs less than a sketch per zone.
    """
    return _fare_ranks(cleaned).groupBy(PICKUP_ZONE).agg(F.sum("n").alias("trip_count"), _fare_at(0.5).alias("median_fare"))


def distinct_routes(cleaned: DataFrame) -> DataFrame:
    """Distinct dropoff zones per pickup zone, plus all distinct routes (pickup NULL).

    Trips shrink to their zone pairs first, so the rollup doubles only those. The counts are exact.
    """
    routes = cleaned.where(F.col(DROPOFF_ZONE).isNotNull()).select(PICKUP_ZONE, DROPOFF_ZONE).distinct()
    return routes.rollup(PICKUP_ZONE).agg(_count().alias("distinct_dropoffs"))


def _clock_hour(time: str) -> F.Column:
    """The wall-clock hour that holds ``time``, whatever the session's time zone."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def zone_taxi_balance(cleaned: DataFrame) -> DataFrame:
    """Departures, arrivals and their running difference per zone and clock hour; each trip id counts once.

    A trip departs in the hour of its pickup and arrives in the hour of its
    dropoff. The running sum sees one row per zone and hour, not per trip.
    """
    trips = cleaned.select(
        "trip_id",
        F.struct(F.col(PICKUP_ZONE).alias("LocationID"), _clock_hour(PICKUP).alias("hour_start"), F.lit(1).alias("leaves")).alias("start"),
        F.struct(F.col(DROPOFF_ZONE).alias("LocationID"), _clock_hour(DROPOFF).alias("hour_start"), F.lit(0).alias("leaves")).alias("end"),
    ).distinct()
    hours = trips.select(F.inline(F.array("start", "end"))).groupBy("LocationID", "hour_start").agg(
        F.sum("leaves").cast("bigint").alias("departures"), F.sum(1 - F.col("leaves")).cast("bigint").alias("arrivals")
    )
    so_far = Window.partitionBy("LocationID").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("net", F.col("arrivals") - F.col("departures")).withColumn("running_net", F.sum("net").over(so_far))


def zone_demand_forecast(cleaned: DataFrame, first_day: str = "2022-03-25", weeks: int = 4) -> DataFrame:
    """Forecast and actual trips per pickup zone for each of the 168 hours from ``first_day``.

    The forecast is the mean over the ``weeks`` before of the zone's trips in
    the same hour of the same weekday. Zones without a trip in those weeks are
    left out; hours without trips count 0.
    """
    day = F.datediff(F.to_date(PICKUP), F.lit(first_day).cast("date"))
    slot = F.pmod(day, F.lit(7)) * 24 + F.hour(PICKUP)
    counts = (
        cleaned.where(day.between(-7 * weeks, 6))
        .groupBy(PICKUP_ZONE, slot.alias("slot"))
        .agg(F.count_if(day < 0).alias("before"), F.count_if(day >= 0).alias("actual"))
    )
    zones = counts.groupBy(PICKUP_ZONE).agg(
        F.sum("before").alias("known"), F.map_from_entries(F.collect_list(F.struct("slot", F.struct("before", "actual")))).alias("slots")
    )
    hours = zones.where("known > 0").select(PICKUP_ZONE, "slots", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    found = F.try_element_at("slots", F.col("slot"))
    return hours.select(
        PICKUP_ZONE,
        (F.lit(first_day).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("slot"))).alias("hour_start"),
        (F.coalesce(found["before"], F.lit(0)) / F.lit(weeks)).alias("forecast_trips"),
        F.coalesce(found["actual"], F.lit(0)).cast("bigint").alias("actual_trips"),
    )


def surcharge_incidence(raw: DataFrame) -> DataFrame:
    """Share of valid trips charged the congestion surcharge and the airport fee, per pickup zone.

    Takes raw records, since a filled-in mean is no charge. NULL and NaN
    amounts are unknown and left out of the shares.
    """
    columns = [_count().alias("trip_count")]
    for amount, name in (("congestion_surcharge", "congestion"), ("airport_fee", "airport_fee")):
        known = F.count_if(F.col(amount).isNotNull() & ~F.isnan(amount))
        charged = F.count_if((F.col(amount) > 0) & ~F.isnan(amount))
        columns += [known.alias(f"{name}_known"), safe_ratio(charged, known).alias(f"{name}_share")]
    return raw.where(valid_trip()).groupBy(PICKUP_ZONE).agg(*columns)
