"""Runnable jobs: each takes a session and a folder of Parquet tables.

A job reads ``trips`` (and lookups where needed) from ``data_dir``, runs one
report or pipeline and returns its result as a DataFrame. Jobs that produce
a table (cleaned trips, quarantine, exports, scored trips) write it to a
fresh folder below the session's shared folder (``spark.checkpoint.dir``)
and return the table as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.functions.grading import explained_pct, fit_verdict as verdict_of
from tripfare.operators import bootstrap, cleaning, day_summaries, demand, diagnostics, drift, fleet, quality, shared_rides, stats
from tripfare.operators import regression as reg
from tripfare.operators.histogram import equal_width_histogram, grid_counts
from tripfare.operators.outliers import apply_fences, fences_frame, sequential_fences
from tripfare.operators.sampling import (
    BALANCED_SIZE,
    FARE_SAMPLE_SEED,
    SAMPLE_FRACTION,
    SCATTER_SAMPLE_SEED,
    balanced_sample,
    in_key_sample,
    key_sample,
)
from tripfare.plans import backtest
from tripfare.plans.fare_model import (
    FareModel,
    cv_scores_frame,
    standard_rate_segment,
    train_fare_model as train_model,
)
from tripfare.plans import fare_model_variants as variants
from tripfare.plans.refresh import refresh_reports as refresh_all
from tripfare.schema import CLEANED_SCHEMA, DISTANCE, DROPOFF, DROPOFF_ZONE, FARE, PICKUP, PICKUP_ZONE, RATE_CODE
from tripfare.session import run_dir
from tripfare.sources.sinks import read_csv, write_and_read_table, write_csv
from tripfare.sources.trips import (
    read_cleaned_trips,
    read_keyless_trips,
    read_payment_types,
    read_rate_codes,
    read_taxi_zones,
    read_trips,
    table_path,
)

CLEANED_EXPORT_LIMIT = 10_000
PREDICTION_EXPORT_LIMIT = 20


# --- inputs ------------------------------------------------------------------

def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "trips"))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_taxi_zones(spark, table_path(data_dir, "taxi_zones"))


def _cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Cleaned trips; with ``columns``, only those (and only their fill values are computed).

    A table ``cleaned_trips`` in the folder, as :func:`clean_trips` writes it, is used as it stands.
    """
    stored = read_cleaned_trips(spark, table_path(data_dir, "cleaned_trips"))
    if stored is not None:
        return stored.select(*columns) if columns else stored
    return cleaning.clean_trips(_trips(spark, data_dir), columns=columns or None)


MODEL_INPUT = ("trip_id", DISTANCE, FARE, RATE_CODE)


def _model(spark: SparkSession, data_dir: str, exact_fences: bool = True) -> FareModel:
    return train_model(_cleaned(spark, data_dir, *MODEL_INPUT), exact_fences=exact_fences)


# --- scan and inspect ----------------------------------------------------------

def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records, read and checked against the declared schema."""
    return _trips(spark, data_dir)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw trip records."""
    return quality.row_count(_trips(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and nullability of each raw column."""
    return quality.schema_report(_trips(spark, data_dir))


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 raw records with the smallest trip id."""
    return quality.preview(_trips(spark, data_dir))


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, pickup hour and weekday and integer passenger count of every raw record."""
    return cleaning.with_time_features(_trips(spark, data_dir)).select(
        "trip_id", "duration_minutes", "pickup_hour", "pickup_day_of_week", "passenger_count"
    )


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of rate code, payment type and passenger count."""
    return quality.code_value_counts(_trips(spark, data_dir))


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modes and means cleaning fills gaps with."""
    return cleaning.fill_values_frame(_trips(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN, negative and zero counts per raw column."""
    return quality.data_quality_report(_trips(spark, data_dir))


# --- cleaning ----------------------------------------------------------------

def clean_trips(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned trips, written as a table and returned as stored.

    ``path`` names the folder to write, which must not exist yet. Written as
    ``cleaned_trips.parquet`` beside the other tables, it is what chart, report
    and model jobs read from then on, instead of cleaning the trips again.
    """
    return write_and_read_table(cleaning.clean_trips(_trips(spark, data_dir)), path or run_dir(spark, "clean_trips"))


def preview_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 cleaned trips with the smallest trip id."""
    return quality.preview(_cleaned(spark, data_dir))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records with the first rule they break, written as a quarantine table."""
    out = run_dir(spark, "quarantine")
    return write_and_read_table(cleaning.quarantine_rejected(_trips(spark, data_dir)), out, mode="overwrite")


def clean_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw records to the standard-rate segment."""
    return cleaning.clean_stage_counts(_trips(spark, data_dir))


def export_cleaned_csv(
    spark: SparkSession, data_dir: str, limit: int | None = CLEANED_EXPORT_LIMIT, path: str | None = None
) -> DataFrame:
    """Cleaned trips written as CSV (at most ``limit`` rows) and read back.

    ``path`` names the folder to write, which must not exist yet.
    """
    out = path or run_dir(spark, "cleaned_csv")
    write_csv(_cleaned(spark, data_dir), out, limit=limit)
    return read_csv(spark, out, CLEANED_SCHEMA)


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis that arrive in and leave each zone, hour by hour, with the running difference."""
    return demand.zone_taxi_balance(_cleaned(spark, data_dir, "trip_id", PICKUP, DROPOFF, PICKUP_ZONE, DROPOFF_ZONE))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's forecast and actual trips for every hour of a week."""
    return demand.zone_demand_forecast(_cleaned(spark, data_dir, PICKUP, PICKUP_ZONE))


def taxis_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis with passengers at the same time, hour by hour: the peak and the average."""
    return fleet.taxis_in_use(_cleaned(spark, data_dir, "trip_id", PICKUP, DROPOFF, "duration_minutes"))


def shared_ride_potential(spark: SparkSession, data_dir: str, wait_minutes: int = 5, seats: int = 4) -> DataFrame:
    """Rides each route would need if passengers who leave within ``wait_minutes`` shared a taxi."""
    trips = _cleaned(spark, data_dir, "trip_id", PICKUP, PICKUP_ZONE, DROPOFF_ZONE, "passenger_count")
    return shared_rides.shared_ride_potential(trips, wait_minutes, seats)


def upfront_fare_quotes(
    spark: SparkSession, data_dir: str, cutoff: str = "2022-03-01 00:00:00", min_trips: int = 20
) -> DataFrame:
    """Fare and minutes quoted for each trip from ``cutoff`` on, from the trips before, beside what it came to.

    Each trip id counts once. The quotes are written as a table first.
    """
    columns = ("trip_id", PICKUP, PICKUP_ZONE, DROPOFF_ZONE, "pickup_hour", FARE, "duration_minutes")
    trips = _cleaned(spark, data_dir, *columns)
    before = F.col(PICKUP) < F.lit(cutoff).cast("timestamp_ntz")
    quotes = write_and_read_table(fleet.quote_table(trips.where(before).distinct()), run_dir(spark, "quotes"))
    return fleet.quote_trips(trips.where(~before).distinct(), quotes, min_trips)


# --- record checks ---------------------------------------------------------------

def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per trip id, written as a table."""
    out = run_dir(spark, "dedupe_trips")
    return write_and_read_table(quality.dedupe_trips(_trips(spark, data_dir)), out, mode="overwrite")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once."""
    return quality.duplicate_report(_trips(spark, data_dir))


def out_of_span_trips(
    spark: SparkSession,
    data_dir: str,
    span_start: str = quality.SPAN_START,
    span_end: str = quality.SPAN_END,
) -> DataFrame:
    """Records picked up outside the data set's time span (wall clock, end exclusive)."""
    return quality.out_of_span_trips(_trips(spark, data_dir), span_start, span_end)


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with negative, zero or over-a-day durations."""
    return quality.duration_anomalies(_cleaned(spark, data_dir, "trip_id", "duration_minutes"))


def speed_outliers(spark: SparkSession, data_dir: str, max_mph: float = quality.MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Cleaned trips faster than ``max_mph`` (100 by default) on average."""
    return quality.speed_outliers(_cleaned(spark, data_dir, "trip_id", DISTANCE, "duration_minutes"), max_mph)


def amount_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose total is not the sum of its parts."""
    return quality.amount_consistency_check(_trips(spark, data_dir))


def monthly_drift_report(spark: SparkSession, data_dir: str, base_month: str = "2022-01-01") -> DataFrame:
    """How far each column's values in every month lie from those of ``base_month``."""
    return drift.monthly_drift(_trips(spark, data_dir), base_month)


def unlisted_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records naming a NULL, unlisted or unknown zone."""
    return quality.unlisted_zone_counts(_trips(spark, data_dir), _zones(spark, data_dir))


# --- demand reports ----------------------------------------------------------------

def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average fare per pickup hour."""
    return demand.hourly_demand(_cleaned(spark, data_dir, "pickup_hour", FARE))


def hourly_demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, average fare and duration per weekday and pickup hour."""
    return demand.hourly_demand_by_weekday(
        _cleaned(spark, data_dir, "pickup_day_of_week", "pickup_hour", FARE, "duration_minutes")
    )


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fare takings, total takings and average distance per pickup date."""
    return demand.daily_demand(_cleaned(spark, data_dir, PICKUP, FARE, "total_amount", DISTANCE))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, takings, average fare, card tip share and duration per pickup month."""
    return demand.monthly_summary(
        _cleaned(spark, data_dir, PICKUP, "total_amount", FARE, "payment_type", "tip_amount", "duration_minutes")
    )


def rolling_7day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips with the trailing seven-day total and average."""
    return demand.rolling_demand(_cleaned(spark, data_dir, PICKUP), days=7)


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, share, average fare and distance per pickup zone, with its name."""
    return demand.zone_demand(_cleaned(spark, data_dir, PICKUP_ZONE, FARE, DISTANCE), _zones(spark, data_dir))


def surcharge_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips charged the congestion surcharge and the airport fee, per pickup zone."""
    return demand.surcharge_incidence(_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest pickup-dropoff zone pairs."""
    return demand.top_routes(
        _cleaned(spark, data_dir, PICKUP_ZONE, DROPOFF_ZONE, FARE, "duration_minutes"), _zones(spark, data_dir)
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, average fare and distance between pickup and dropoff boroughs."""
    return demand.borough_flows(
        _cleaned(spark, data_dir, PICKUP_ZONE, DROPOFF_ZONE, FARE, DISTANCE), _zones(spark, data_dir)
    )


def top_pickup_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup zones in each hour."""
    return demand.top_pickup_zones_per_hour(_cleaned(spark, data_dir, "pickup_hour", PICKUP_ZONE))


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average fare per pickup zone and hour, for a heat map."""
    return demand.zone_hour_demand(_cleaned(spark, data_dir, PICKUP_ZONE, "pickup_hour", FARE))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares and fees of trips from and to airport zones."""
    return demand.airport_trip_summary(
        _cleaned(
            spark, data_dir, PICKUP_ZONE, DROPOFF_ZONE, FARE, DISTANCE, "duration_minutes", "airport_fee", RATE_CODE
        ),
        _zones(spark, data_dir),
    )


def fare_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fare statistics and distance per rate code, with its description."""
    rates = read_rate_codes(spark, table_path(data_dir, "rate_codes"))
    return demand.fare_by_rate_code(_cleaned(spark, data_dir, RATE_CODE, FARE, DISTANCE), rates)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips, takings and card tip rate per payment type, over raw records."""
    payments = read_payment_types(spark, table_path(data_dir, "payment_types"))
    return demand.payment_mix(_trips(spark, data_dir), payments)


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card tip rate and share of zero tips per pickup hour."""
    return demand.tip_rate_by_hour(_cleaned(spark, data_dir, "pickup_hour", "payment_type", "tip_amount", FARE))


def tip_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card tip rate and share of zero tips per pickup zone."""
    cleaned = _cleaned(spark, data_dir, PICKUP_ZONE, "payment_type", "tip_amount", FARE)
    return demand.tip_rate_by_zone(cleaned, _zones(spark, data_dir))


def fare_per_minute_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per minute of plausible trips per pickup hour."""
    return demand.fare_per_minute_by_hour(_cleaned(spark, data_dir, "pickup_hour", FARE, DISTANCE, "duration_minutes"))


def fare_per_mile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile and average speed of plausible trips per pickup zone."""
    return demand.fare_per_mile_by_zone(_cleaned(spark, data_dir, PICKUP_ZONE, FARE, DISTANCE, "duration_minutes"))


def distance_fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and least-squares line of fare on distance per pickup hour."""
    return demand.distance_fare_by_hour(_cleaned(spark, data_dir, "pickup_hour", FARE, DISTANCE))


def fare_distribution_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fare quartiles and mean per pickup zone."""
    return demand.fare_distribution_by_zone(_cleaned(spark, data_dir, PICKUP_ZONE, FARE))


def fare_quantiles_by_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched fare quartiles and 90th percentile per pickup hour."""
    return demand.fare_quantiles_by_hour(_cleaned(spark, data_dir, "pickup_hour", FARE))


def median_fare_by_zone_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median fare per pickup zone."""
    return demand.median_fare_by_zone(_cleaned(spark, data_dir, PICKUP_ZONE, FARE))


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct dropoff zones per pickup zone, and all distinct routes."""
    return demand.distinct_routes(_cleaned(spark, data_dir, PICKUP_ZONE, DROPOFF_ZONE))


# --- chart tables -----------------------------------------------------------------

def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of every cleaned fare."""
    return equal_width_histogram(_cleaned(spark, data_dir, FARE), FARE, 50)


def fare_histogram_0_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of cleaned fares from 0 to 100 dollars."""
    return equal_width_histogram(_cleaned(spark, data_dir, FARE).where(stats.fare_in_chart_range()), FARE, 50)


def fare_central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and mode of cleaned fares from 0 to 100 dollars."""
    return stats.central_tendency(_cleaned(spark, data_dir, FARE).where(stats.fare_in_chart_range()))


def distance_fare_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and least-squares line of fare on distance over plausible trips."""
    return stats.distance_fare_relation(_cleaned(spark, data_dir, FARE, DISTANCE))


def distance_fare_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% confidence band of the fare-on-distance line at 100 distances."""
    return stats.distance_fare_band(_cleaned(spark, data_dir, FARE, DISTANCE))


def distance_fare_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% band of the fare-on-distance line from 1,000 resamples of all plausible trips."""
    return bootstrap.distance_fare_bootstrap_band(_cleaned(spark, data_dir, FARE, DISTANCE))


def distance_fare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible trips in each cell of a grid of one mile by two dollars."""
    plausible = _cleaned(spark, data_dir, FARE, DISTANCE).where(stats.plausible_trip())
    cells = grid_counts(plausible, DISTANCE, FARE, stats.PLAUSIBLE_DISTANCE_MAX, stats.PLAUSIBLE_FARE_MAX, bins=50)
    return cells.toDF("distance_bin", "fare_bin", "distance_from", "fare_from", "trip_count")


def balanced_zone_sample(spark: SparkSession, data_dir: str, k: int = BALANCED_SIZE) -> DataFrame:
    """``k`` random trips from every pickup zone, weighted by how many trips each stands for."""
    trips = quality.dedupe_trips(_cleaned(spark, data_dir, "trip_id", PICKUP_ZONE, DISTANCE, FARE))
    return balanced_sample(trips, PICKUP_ZONE, k).select("trip_id", PICKUP_ZONE, DISTANCE, FARE, "weight")


#: The quarter, one month, one week and one day.
REPORTED_RANGES = (("2022-01-01", "2022-03-31"), ("2022-01-01", "2022-01-31"), ("2022-02-14", "2022-02-20"), ("2022-03-17", "2022-03-17"))


def date_range_reports(spark: SparkSession, data_dir: str, ranges: Sequence[tuple[str, str]] = REPORTED_RANGES) -> DataFrame:
    """Fare fences and the fare-on-distance line of standard-rate trips for date ranges, from daily summaries."""
    trips = standard_rate_segment(_cleaned(spark, data_dir, PICKUP, FARE, DISTANCE, RATE_CODE))
    days = write_and_read_table(day_summaries.summarise_days(trips), run_dir(spark, "day_summaries"))
    return day_summaries.range_reports(days, ranges)


def distance_fare_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% key-hashed sample of plausible trips as scatter points."""
    plausible = _cleaned(spark, data_dir, "trip_id", DISTANCE, FARE).where(stats.plausible_trip())
    return key_sample(plausible, SAMPLE_FRACTION, SCATTER_SAMPLE_SEED)


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """A reproducible sample of cleaned trips (10% by default), chosen by trip id."""
    return key_sample(_cleaned(spark, data_dir), fraction, FARE_SAMPLE_SEED)


def fare_histogram_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of the fares of a 10% sample, counts not scaled."""
    sampled = key_sample(_cleaned(spark, data_dir, "trip_id", FARE), SAMPLE_FRACTION, FARE_SAMPLE_SEED)
    return equal_width_histogram(sampled, FARE, 50)


def fare_central_tendency_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and mode of 0-100 dollar fares in a 10% sample."""
    sampled = key_sample(_cleaned(spark, data_dir, "trip_id", FARE), SAMPLE_FRACTION, FARE_SAMPLE_SEED)
    return stats.central_tendency(sampled.where(stats.fare_in_chart_range()))


def distance_fare_trend_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """r over all plausible trips and the trend line over their 10% sample."""
    plausible = _cleaned(spark, data_dir, "trip_id", DISTANCE, FARE).where(stats.plausible_trip())
    return stats.trend_with_sample(plausible, in_key_sample(SAMPLE_FRACTION, SCATTER_SAMPLE_SEED))


# --- fare model --------------------------------------------------------------------

def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential Tukey fences of fare then distance (sketched quartiles)."""
    segment = standard_rate_segment(_cleaned(spark, data_dir, *MODEL_INPUT))
    return fences_frame(segment, sequential_fences(segment))


def outlier_fences_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential Tukey fences with exact quartiles."""
    segment = standard_rate_segment(_cleaned(spark, data_dir, *MODEL_INPUT))
    return fences_frame(segment, sequential_fences(segment, exact=True))


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-rate cleaned trips inside both fences (exact quartiles), all cleaned columns.

    These are the rows the fare model trains and tests on.
    """
    segment = standard_rate_segment(_cleaned(spark, data_dir))
    return apply_fences(segment, sequential_fences(segment, exact=True))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed trips with their side and, for training rows, fold."""
    model = _model(spark, data_dir)
    return model.split.select("trip_id", DISTANCE, FARE, "side", "fold")


def fit_elastic_net(
    spark: SparkSession, data_dir: str, reg_param: float = 0.001, elastic_net_param: float = 0.0
) -> DataFrame:
    """Penalised line fitted on all training rows for given settings."""
    model = _model(spark, data_dir)
    coef, intercept = reg.elastic_net_line(model.train_moments, reg_param, elastic_net_param)
    return spark.createDataFrame(
        [(model.train_moments.n, reg_param, elastic_net_param, coef, intercept)],
        "n bigint, reg_param double, elastic_net_param double, coefficient double, intercept double",
    )


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated RMSE of the 18 candidates."""
    return cv_scores_frame(spark, _model(spark, data_dir))


def _summary(model: FareModel) -> DataFrame:
    best = model.best
    metrics = reg.regression_metrics(model.predictions())
    return metrics.select(
        F.lit(model.segment_rows).cast("bigint").alias("segment_rows"),
        F.lit(model.trimmed_rows).cast("bigint").alias("trimmed_rows"),
        F.lit(model.train_rows).cast("bigint").alias("train_rows"),
        F.lit(model.test_rows).cast("bigint").alias("test_rows"),
        F.lit(best.reg_param if best else None).cast("double").alias("reg_param"),
        F.lit(best.elastic_net_param if best else None).cast("double").alias("elastic_net_param"),
        F.lit(best.max_iter if best else None).cast("int").alias("max_iter"),
        F.lit(model.coefficient).cast("double").alias("coefficient"),
        F.lit(model.intercept).cast("double").alias("intercept"),
        "rmse",
        "r2",
    )


def train_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts, chosen settings, fitted line and held-out metrics."""
    return _summary(_model(spark, data_dir))


def predict_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out trips with the model's predicted fare."""
    return _model(spark, data_dir).predictions()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, RMSE and R² on held-out trips."""
    return reg.regression_metrics(_model(spark, data_dir).predictions())


def fit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's R² graded good, acceptable or poor."""
    metrics = reg.regression_metrics(_model(spark, data_dir).predictions())
    return metrics.select("r2", explained_pct("r2").alias("explained_pct"), verdict_of("r2").alias("verdict"))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean, train, score and grade in one run."""
    metrics = reg.regression_metrics(_model(spark, data_dir).predictions())
    return metrics.select(
        "rmse", "r2", explained_pct("r2").alias("explained_pct"), verdict_of("r2").alias("verdict")
    )


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every standard-rate cleaned trip scored by the model, written as a table."""
    cleaned = _cleaned(spark, data_dir, *MODEL_INPUT)
    model = train_model(cleaned)
    segment = standard_rate_segment(cleaned).select("trip_id", DISTANCE, FARE)
    scored = model.predictions(segment).withColumn("residual", F.col(FARE) - F.col("prediction"))
    return write_and_read_table(scored, run_dir(spark, "scored_trips"), mode="overwrite")


def export_predictions_csv(
    spark: SparkSession, data_dir: str, limit: int | None = PREDICTION_EXPORT_LIMIT, path: str | None = None
) -> DataFrame:
    """Actual and predicted fares of the held-out trips with the smallest ids, as CSV.

    ``path`` names the folder to write, which must not exist yet.
    """
    preds = _model(spark, data_dir).predictions().select("trip_id", FARE, "prediction")
    chosen = preds.orderBy("trip_id").limit(limit) if limit is not None else preds
    out = path or run_dir(spark, "predictions_csv")
    write_csv(chosen.select(FARE, "prediction"), out)
    return chosen.orderBy("trip_id")


def prediction_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest actual or predicted held-out fare."""
    return diagnostics.prediction_extent(_model(spark, data_dir).predictions())


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of held-out residuals."""
    return diagnostics.residual_histogram(_model(spark, data_dir).predictions())


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of held-out residuals on 200 points."""
    return diagnostics.residual_density(_model(spark, data_dir).predictions())


def fare_model_several_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = (DISTANCE, "duration_minutes")
) -> DataFrame:
    """The fare model trained on a list of feature columns."""
    return variants.fare_model_on_features(_cleaned(spark, data_dir, "trip_id", FARE, RATE_CODE, *features), features)


def fare_model_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare-on-distance model of each rate code by itself."""
    return variants.fare_model_by_rate_code(_cleaned(spark, data_dir, *MODEL_INPUT))


def fare_model_backtest(
    spark: SparkSession, data_dir: str, first_week: str = "2022-01-31", test_weeks: int = 9, train_weeks: int = 4
) -> DataFrame:
    """The fare model retrained week after week, next to the first one kept."""
    return backtest.fare_model_backtest(_cleaned(spark, data_dir, PICKUP, *MODEL_INPUT), first_week, test_weeks, train_weeks)


def fare_model_keyless_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and predicted fare of each standard-rate trip, without using record ids."""
    raw = read_keyless_trips(spark, table_path(data_dir, "trips"))
    return variants.role_and_prediction(cleaning.clean_trips(raw, columns=MODEL_INPUT))


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean once into a written table, then write every report table and the model outputs.

    Returns one row per written table with its row count; the tables sit in a
    fresh folder below the shared folder.
    """
    return refresh_all(spark, data_dir, run_dir(spark, "reports"))
