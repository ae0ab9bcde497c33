"""Reports built from raw trip records, restricted to trips with passengers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.casts import is_finite
from tallymill.functions.times import SECONDS_PER_DAY
from tallymill.operators.ordering import (
    ceil_div,
    integer_bands,
    running_totals,
    value_at,
)
from tallymill.operators.summaries import stable_max_by, summarize
from tallymill.plans.trips.models import (
    TRIP_TOTALS,
    filter_trips_with_passengers,
    with_times,
)
from tallymill.scratch import materialize

ROUTE_KEYS = ("pu_location_id", "do_location_id")
_DAYS_PER_WEEK = 7


def compute_daily_trend(raw_trips_df: DataFrame) -> DataFrame:
    """Compute daily pickup counts with a seven-day moving average and week-over-week ratio.

    Each day's count is exploded to that day and the following seven. This fills in days without
    pickups, and an outlier year adds only eight rows instead of a date spine spanning decades.
    """
    lagged_counts_df = (
        with_times(filter_trips_with_passengers(raw_trips_df))
        .groupBy("trip_date")
        .agg(F.count("trip_date").alias("trips"))
        .filter(F.col("trips") > 0)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK))))
    )

    def sum_lagged_trips(min_lag: int, max_lag: int) -> Column:
        return F.sum(
            F.when(F.col("age").between(min_lag, max_lag), F.col("trips")).otherwise(0)
        )

    trend_df = lagged_counts_df.groupBy(
        F.date_add("trip_date", "age").alias("trip_date")
    ).agg(
        sum_lagged_trips(0, 0).alias("total_trips"),
        (sum_lagged_trips(0, _DAYS_PER_WEEK - 1) / _DAYS_PER_WEEK).alias(
            "avg_trips_7d"
        ),
        sum_lagged_trips(_DAYS_PER_WEEK, _DAYS_PER_WEEK).alias("trips_week_before"),
    )
    return trend_df.withColumn(
        "week_ratio", F.try_divide("total_trips", "trips_week_before")
    )


def summarize_routes(raw_trips_df: DataFrame) -> DataFrame:
    """Aggregate trips, distance, fares and exact median duration by pickup and dropoff zone.

    The median is computed from a duration histogram and excludes trips without a positive duration.
    """
    trips_df = with_times(filter_trips_with_passengers(raw_trips_df)).withColumn(
        "seconds", F.when(F.col("seconds") > 0, F.col("seconds"))
    )
    histogram_df = materialize(
        summarize(
            trips_df, [*ROUTE_KEYS, "seconds"], count="total_trips", sums=TRIP_TOTALS
        )
    ).withColumn(
        "timed", F.when(F.isnotnull("seconds"), F.col("total_trips")).otherwise(0)
    )
    duration_count = F.col("timed_overall")
    lower_median = value_at(ceil_div(duration_count, 2), "seconds", "timed")
    upper_median = value_at(ceil_div(duration_count + 1, 2), "seconds", "timed")
    return (
        running_totals(
            histogram_df, ROUTE_KEYS, "seconds", ["timed"], [integer_bands(19)]
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in ("total_trips", *TRIP_TOTALS)],
            ((lower_median + upper_median) / 2).alias("median_seconds"),
        )
    )


def compute_peak_concurrency(raw_trips_df: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per date and when it was first reached.

    Only trips of up to 24 hours are counted, from pickup (inclusive) to dropoff (exclusive). Trips
    that cross midnight are split there, so each date's running sum is computed independently, over
    at most one net change per second.
    """
    trips_df = with_times(filter_trips_with_passengers(raw_trips_df))
    midnight = F.col("dropoff").cast("date").cast("timestamp_ntz")
    has_valid_duration = F.col("seconds").between(1, SECONDS_PER_DAY)
    ends_after_midnight = has_valid_duration & (F.col("dropoff") > midnight)

    def build_event(condition: Column, event_time: Column, delta: int) -> Column:
        return F.struct(
            event_time.alias("instant"), F.when(condition, delta).alias("step")
        )

    events = F.array(
        build_event(has_valid_duration, F.col("pickup"), 1),
        build_event(ends_after_midnight & (F.col("pickup") < midnight), midnight, 1),
        build_event(ends_after_midnight, F.col("dropoff"), -1),
    )
    daily_window = Window.partitionBy("trip_date").orderBy("instant")
    concurrency_df = (
        trips_df.select(F.inline(events))
        .filter(F.isnotnull("step"))
        .groupBy("instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("trip_date", F.col("instant").cast("date"))
        .withColumn("under_way", F.sum("step").over(daily_window))
    )
    return concurrency_df.groupBy("trip_date").agg(
        F.max("under_way").alias("peak_trips"),
        stable_max_by("instant", "under_way").alias("peak_at"),
    )


def estimate_fare_quantiles(
    raw_trips_df: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 fare per pickup zone using mergeable quantile sketches.

    Each estimate is an observed fare with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}
    fares = F.percentile_approx("fare_amount", list(quantiles.values()), accuracy)
    return (
        filter_trips_with_passengers(raw_trips_df)
        .filter(is_finite("fare_amount"))
        .groupBy("pu_location_id")
        .agg(
            F.count("*").alias("trip_count"),
            *[fares[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
