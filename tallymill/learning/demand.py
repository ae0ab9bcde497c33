"""Taxi demand models: a seven-day pickup forecast per zone, and zone ranking by PageRank."""

from __future__ import annotations

import datetime
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.cleaning import drop_null_rows
from tallymill.operators.pagerank import pagerank
from tallymill.plans.trips.models import filter_trips_with_passengers, with_times
from tallymill.plans.trips.reports import ROUTE_KEYS
from tallymill.scratch import materialize

_ZONE_COLUMN = "pu_location_id"
_DAYS_PER_WEEK = 7
# Days above or below their weekday's median by more than this factor count as outages or events.
_OUTLIER_RATIO = 1.4
# The expected pickup count at which a zone's own weekday pattern gets 50% of the weight.
_SHRINKAGE_STRENGTH = 200


class _WeekdayBaseline(NamedTuple):
    """A weekday's baseline pickups over all zones, its non-outlier days and their weighted sum."""

    level: float
    ordinary_days: list[int]
    volume: float


def forecast_week(
    records_df: DataFrame, start_date: datetime.date, half_life_days: int = 56
) -> DataFrame:
    """Return forecast and actual pickups per zone for the seven days from ``start_date``.

    The model is fitted on all earlier pickups, with weights that halve every ``half_life_days``.
    A forecast is the product of the weekday's baseline over all zones, the zone's share, and the
    zone's weekday factor, which is shrunk toward 1 at low volumes. Pooling the weekly seasonality
    avoids overfitting small zones. Outages and one-off events are excluded from the shares.
    """
    day, trip_count = F.col("day"), F.col("trips")
    counts_df = materialize(
        with_times(
            drop_null_rows(filter_trips_with_passengers(records_df), [_ZONE_COLUMN])
        )
        .groupBy(_ZONE_COLUMN, F.datediff("trip_date", F.lit(start_date)).alias("day"))
        .agg(F.count("*").alias("trips"))
    ).filter(day < _DAYS_PER_WEEK)

    daily_totals = dict(
        counts_df.filter(day < 0).groupBy("day").agg(F.sum(trip_count)).collect()
    )
    latest_day = max(daily_totals, default=0)
    decay_weight = F.pow(2.0, (day - latest_day) / half_life_days)
    baselines = [
        _compute_weekday_baseline(
            daily_totals,
            offset,
            lambda past_day: 2 ** ((past_day - latest_day) / half_life_days),
        )
        for offset in range(_DAYS_PER_WEEK)
    ]
    inlier_days = [
        inlier_day for baseline in baselines for inlier_day in baseline.ordinary_days
    ]
    volumes = [baseline.volume for baseline in baselines]

    offset = F.col("offset")
    is_weekday_inlier = day.isin(inlier_days) & (F.pmod(day, _DAYS_PER_WEEK) == offset)
    zone_weekday_df = (
        counts_df.withColumn("offset", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(_ZONE_COLUMN, offset)
        .agg(
            F.min(day).alias("first_day"),
            F.sum(F.when(day == offset, trip_count).otherwise(0)).alias("actual_trips"),
            F.sum(
                F.when(is_weekday_inlier, trip_count * decay_weight).otherwise(0)
            ).alias("observed"),
        )
        .filter(F.col("first_day") < 0)
    )
    zone_share = F.sum("observed").over(Window.partitionBy(_ZONE_COLUMN)) / (
        sum(volumes) or 1.0
    )
    weekday_factor = (F.col("observed") + _SHRINKAGE_STRENGTH) / (
        zone_share * F.lit(volumes)[offset] + _SHRINKAGE_STRENGTH
    )
    level = F.lit([baseline.level for baseline in baselines])[offset]
    return zone_weekday_df.select(
        _ZONE_COLUMN,
        F.date_add(F.lit(start_date), offset).alias("trip_date"),
        "actual_trips",
        (level * zone_share * weekday_factor).alias("forecast_trips"),
    )


def compute_zone_pagerank(records_df: DataFrame) -> DataFrame:
    """Return each zone's pickup count, dropoff count and PageRank ``score`` on the trip graph."""
    trips_df = drop_null_rows(filter_trips_with_passengers(records_df), ROUTE_KEYS)
    edges_df = trips_df.groupBy(*ROUTE_KEYS).count().toDF("source", "target", "weight")
    return pagerank(edges_df).toDF("location_id", "pickups", "dropoffs", "score")


def _compute_weekday_baseline(
    daily_totals: dict[int, int], offset: int, weight_fn: Callable[[int], float]
) -> _WeekdayBaseline:
    """Compute a forecast day's weekday baseline from totals keyed by day offset from the start.

    A day without pickups counts as zero only if its week has data, so that an outlier date doesn't
    add years of empty days. A weekday with no history yet falls back to the level over all days.
    """
    first_day = min(daily_totals, default=0)
    matching_days = {day - day % _DAYS_PER_WEEK + offset for day in daily_totals}
    totals = {
        day: daily_totals.get(day, 0) for day in matching_days if day >= first_day
    } or daily_totals
    if not totals:
        return _WeekdayBaseline(0.0, [], 0.0)

    sorted_days = sorted(totals, key=totals.get)
    cumulative_weights = list(accumulate(map(weight_fn, sorted_days)))
    weighted_median = totals[
        sorted_days[bisect_right(cumulative_weights, cumulative_weights[-1] / 2)]
    ]
    lower_bound = weighted_median / _OUTLIER_RATIO
    upper_bound = weighted_median * _OUTLIER_RATIO
    inlier_days = [
        day for day in sorted_days if lower_bound <= totals[day] <= upper_bound
    ]
    volume = float(sum(totals[day] * weight_fn(day) for day in inlier_days))
    level = volume / sum(map(weight_fn, inlier_days))
    return (
        _WeekdayBaseline(level, [], 0.0)
        if totals is daily_totals
        else _WeekdayBaseline(level, inlier_days, volume)
    )
