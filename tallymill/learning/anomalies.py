"""Anomaly scoring of trips relative to their peer groups.

Fixed checks catch impossible values. These scores catch contextual anomalies, such as a ten-mile
trip between adjacent zones, heavy traffic at dawn, or a fare inconsistent with the meter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import finite_or_null
from tallymill.operators.joins import LookupTable
from tallymill.plans.trips.models import with_times
from tallymill.plans.trips.reports import ROUTE_KEYS
from tallymill.scratch import materialize

# Grouping keys that define the peer group for each metric.
_PEER_GROUP_KEYS = {
    "distance": ROUTE_KEYS,
    "duration": ("hour_of_day", "distance_band"),
    "fare": ("distance_band", "duration_band"),
}
# A trip is also anomalous if few other trips share its values for these keys.
_RARITY_GROUP_KEYS = {"time": ("pickup_hour",), "route": ROUTE_KEYS}
SIGNALS = (*_RARITY_GROUP_KEYS, *_PEER_GROUP_KEYS)
_TRIP_DETAIL_COLUMNS = (
    "record_id",
    "pickup",
    *ROUTE_KEYS,
    "trip_distance",
    "seconds",
    "fare_amount",
)

_MIN_PEERS = 8
# About 10% on the log scale, so that low-variance peer groups don't inflate small deviations.
_MIN_SPREAD = 0.1
_MIN_PERIOD_HOURS = 24 * 7
_BANDS_PER_LOG_UNIT = 5
_STANDARD_NORMAL_IQR = 1.349
_QUARTILE_ACCURACY = 200


def score_trips(records_df: DataFrame) -> DataFrame:
    """Compute five signal scores, an ``anomaly_score`` and the ``main_signal`` for each record.

    All signals are scaled like standard deviations. Distance, duration and fare are robust z-scores
    on the log scale, within peer groups: distance by route, duration by distance band and hour of
    day, and fare by distance and duration bands. Route and time measure rarity; time also measures
    how far the pickup falls outside the time range of the other trips. A signal is null if its
    input is missing or not positive. The anomaly score is the L2 norm of the signals. Fitting uses
    mergeable quantile sketches, so no task has to hold an entire group.
    """
    features_df = materialize(_build_features(records_df))
    metrics = [*_PEER_GROUP_KEYS, "pickup_hour"]
    quartiles = features_df.agg(
        *[_approx_quartiles(name).alias(name) for name in metrics]
    ).first()
    global_quartiles = {
        name: F.lit(quartiles[name]).cast("array<double>") for name in metrics
    }

    scored_df = features_df
    for name, group_keys in _RARITY_GROUP_KEYS.items():
        scored_df = _compute_rarity_scores(
            features_df, group_keys, f"{name}_score"
        ).attach(scored_df)
    for name, peer_keys in _PEER_GROUP_KEYS.items():
        z_score = (F.col(name) - F.col("center")) / F.col("spread")
        scored_df = _compute_peer_baselines(
            features_df, name, peer_keys, global_quartiles[name]
        ).attach(scored_df)
        scored_df = scored_df.withColumn(f"{name}_score", z_score).drop(
            "center", "spread"
        )
    hour = F.col("pickup_hour")
    hour_quartiles = global_quartiles["pickup_hour"]
    time_deviation = F.greatest(
        hour_quartiles[0] - hour, hour - hour_quartiles[2]
    ) / _robust_stddev(hour_quartiles, _MIN_PERIOD_HOURS)
    scored_df = scored_df.withColumn(
        "time_score", F.greatest("time_score", time_deviation)
    )

    abs_scores = {
        name: F.coalesce(F.abs(f"{name}_score"), F.lit(0.0)) for name in SIGNALS
    }
    main_signal = F.greatest(
        *[
            F.struct(score.alias("size"), F.lit(name).alias("name"))
            for name, score in abs_scores.items()
        ]
    )
    return scored_df.select(
        *_TRIP_DETAIL_COLUMNS,
        *[f"{name}_score" for name in SIGNALS],
        F.sqrt(reduce(add, (score * score for score in abs_scores.values()))).alias(
            "anomaly_score"
        ),
        F.when(main_signal["size"] > 0, main_signal["name"]).alias("main_signal"),
    )


def _build_features(records_df: DataFrame) -> DataFrame:
    features_df = with_times(records_df).select(
        *_TRIP_DETAIL_COLUMNS,
        F.hour("pickup").alias("hour_of_day"),
        (F.unix_date("trip_date") * 24 + F.hour("pickup")).alias("pickup_hour"),
        F.log(finite_or_null("trip_distance")).alias("distance"),
        F.log("seconds").alias("duration"),
        F.log(finite_or_null("fare_amount")).alias("fare"),
    )
    band_columns = {
        f"{name}_band": F.floor(F.col(name) * _BANDS_PER_LOG_UNIT)
        for name in ("distance", "duration")
    }
    return features_df.withColumns(band_columns)


def _approx_quartiles(metric: str) -> Column:
    return F.percentile_approx(metric, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)


def _robust_stddev(quartiles: Column, min_stddev: float) -> Column:
    return F.greatest(
        (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR, F.lit(min_stddev)
    )


def _compute_peer_baselines(
    features_df: DataFrame,
    metric: str,
    peer_keys: Sequence[str],
    global_quartiles: Column,
) -> LookupTable:
    """Compute a metric's median (``center``) and robust stddev (``spread``) per peer group.

    Groups with fewer than ``_MIN_PEERS`` non-null values fall back to ``global_quartiles``.
    """
    quartiles = F.when(
        F.count(metric) >= _MIN_PEERS, _approx_quartiles(metric)
    ).otherwise(global_quartiles)
    baselines_df = features_df.groupBy(*peer_keys).agg(
        quartiles[1].alias("center"),
        _robust_stddev(quartiles, _MIN_SPREAD).alias("spread"),
        F.count("*").alias("count"),
    )
    return LookupTable(baselines_df, peer_keys, "count")


def _compute_rarity_scores(
    features_df: DataFrame, group_keys: Sequence[str], score_col: str
) -> LookupTable:
    """Score each group's rarity as an equivalent z-score.

    The score is the z at which the normal density, relative to its peak, equals the group's size
    relative to the median group size. Groups of at least the median size score zero.
    """
    counts_df = features_df.groupBy(*group_keys).count()
    median_count = counts_df.agg(F.percentile_approx("count", 0.5)).first()[0] or 1
    rarity = F.sqrt(2 * F.log(F.greatest(median_count / F.col("count"), F.lit(1.0))))
    has_all_keys = F.size(F.array_compact(F.array(*group_keys))) == len(group_keys)
    return LookupTable(
        counts_df.withColumn(score_col, F.when(has_all_keys, rarity)),
        group_keys,
        "count",
    )
