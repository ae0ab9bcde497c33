"""Fare models: a linear regression for the tariff, and sigma-clipped fare ranges per zone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import finite_or_null
from tallymill.operators.joins import LookupTable
from tallymill.operators.summaries import stable_max_by
from tallymill.plans.trips.models import filter_trips_with_passengers, with_times
from tallymill.scratch import materialize
from tallymill.sinks.folders import overwrite_parquet
from tallymill.sources.tables import create_literal_df

MAX_MINUTES, MAX_MILES, MAX_FARE = 180, 100, 200

# Distance and duration count as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12
_ZONE_COLUMN = "pu_location_id"


class Tariff(NamedTuple):
    """A linear fare model. All three coefficients are None if the fit has no unique solution."""

    base_fare: float | None = None
    per_mile: float | None = None
    per_minute: float | None = None

    def fare(self) -> Column:
        """Return the predicted fare for a row's ``trip_distance`` and ``minutes``."""
        base_fare, per_mile, per_minute = (
            F.lit(value).cast("double") for value in self
        )
        return (
            base_fare
            + per_mile * F.col("trip_distance")
            + per_minute * F.col("minutes")
        )


def filter_plausible_trips(records_df: DataFrame) -> DataFrame:
    """Keep trips with plausible distance and duration; flag plausible fares as ``used_in_fit``."""

    def is_in_range(column: str, max_value: int) -> Column:
        return (F.col(column) > 0) & (F.col(column) <= max_value)

    used_in_fit = F.coalesce(is_in_range("fare_amount", MAX_FARE), F.lit(False)).alias(
        "used_in_fit"
    )
    return (
        with_times(filter_trips_with_passengers(records_df))
        .withColumn("minutes", F.col("seconds") / 60)
        .filter(
            is_in_range("trip_distance", MAX_MILES)
            & is_in_range("minutes", MAX_MINUTES)
        )
        .select("record_id", "trip_distance", "minutes", "fare_amount", used_in_fit)
    )


def fit_tariff(trips_df: DataFrame) -> Tariff:
    """Fit a tariff to the output of :func:`filter_plausible_trips` by least squares.

    The coefficients are solved from means and covariances computed in a single pass.
    """
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"
    pairs = [
        (miles, miles),
        (minutes, minutes),
        (miles, minutes),
        (miles, fare),
        (minutes, fare),
    ]
    moments = [
        *map(F.avg, (miles, minutes, fare)),
        *(F.covar_pop(*pair) for pair in pairs),
    ]
    mean_x, mean_t, mean_y, var_x, var_t, cov_xt, cov_xy, cov_ty = (
        trips_df.filter("used_in_fit").agg(*moments).first()
    )
    if (
        mean_y is None
        or (determinant := var_x * var_t - cov_xt * cov_xt)
        <= _COLLINEARITY_TOLERANCE * var_x * var_t
    ):
        return Tariff()
    per_mile = (cov_xy * var_t - cov_ty * cov_xt) / determinant
    per_minute = (cov_ty * var_x - cov_xy * cov_xt) / determinant
    return Tariff(
        mean_y - per_mile * mean_x - per_minute * mean_t, per_mile, per_minute
    )


def estimate_fares(records_df: DataFrame, tariff_folder: str) -> DataFrame:
    """Fit the tariff, write it to ``tariff_folder`` and add each trip's ``expected_fare``."""
    trips_df = filter_plausible_trips(records_df)
    tariff = fit_tariff(trips_df)
    schema = ", ".join(f"{name} double" for name in Tariff._fields)
    overwrite_parquet(
        create_literal_df(records_df.sparkSession, [tariff], schema), tariff_folder
    )
    return trips_df.withColumn("expected_fare", tariff.fare())


def sigma_clip_fare_ranges(
    records_df: DataFrame,
    num_stddevs: float = 3.0,
    max_passes: int = 10,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Summarize each pickup zone's positive fares after iterative sigma clipping.

    Each pass drops fares farther from the zone's mean than ``num_stddevs`` sample standard
    deviations plus ``tolerance``. ``rounds`` counts the passes that dropped any fares. The retained
    fares always form a range, so the trips are scanned once into a histogram and each pass only
    narrows the zone's stored bounds. Iteration stops as soon as a pass drops nothing.
    """
    fare = F.col("fare_amount")
    frequency = F.col("trips")
    histogram_df = materialize(
        filter_trips_with_passengers(records_df)
        .filter(finite_or_null(fare) > 0)
        .groupBy(_ZONE_COLUMN, fare)
        .agg(F.count("*").alias("trips"))
    )
    # Compute moments around the most common fare to keep the variance numerically stable.
    offset = fare - F.col("pivot")
    retained_count = F.sum(frequency)
    offset_sum = F.sum(frequency * offset)
    sum_of_squares = F.greatest(
        F.sum(frequency * offset * offset) - offset_sum * offset_sum / retained_count,
        F.lit(0),
    )
    agg_exprs = [
        F.first("fares").alias("fares"),
        F.first("pivot").alias("pivot"),
        F.first("trip_count").alias("trip_count"),
        retained_count.alias("kept_trips"),
        (
            F.first("rounds") + (retained_count < F.first("kept_trips")).cast("int")
        ).alias("rounds"),
        (F.first("pivot") + offset_sum / retained_count).alias("mean_fare"),
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
        (
            num_stddevs
            * F.sqrt(sum_of_squares / F.greatest(retained_count - 1, F.lit(1)))
            + tolerance
        ).alias("reach"),
    ]
    is_inlier = fare.between(F.col("min_fare"), F.col("max_fare")) & (
        F.abs(fare - F.col("mean_fare")) <= F.col("reach")
    )

    def build_zone_lookup(zone_stats_df: DataFrame) -> LookupTable:
        return LookupTable(
            zone_stats_df.withColumn("weight", F.col("fares")), [_ZONE_COLUMN], "weight"
        )

    zone_lookup = build_zone_lookup(
        histogram_df.groupBy(_ZONE_COLUMN).agg(
            F.count("*").alias("fares"),
            stable_max_by("fare_amount", frequency).alias("pivot"),
            retained_count.alias("trip_count"),
            retained_count.alias("kept_trips"),
            F.lit(0).alias("rounds"),
        )
    )
    for pass_number, condition in enumerate([F.lit(True), *[is_inlier] * max_passes]):
        zone_lookup = build_zone_lookup(
            zone_lookup.attach(histogram_df)
            .filter(condition)
            .groupBy(_ZONE_COLUMN)
            .agg(*agg_exprs)
        )
        if (
            0 < pass_number < max_passes
            and zone_lookup.table.filter(F.col("rounds") == pass_number).isEmpty()
        ):
            break
    return zone_lookup.table.drop("fares", "pivot", "reach")
