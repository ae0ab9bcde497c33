"""Audits of raw trip records: invalid values, late-arriving data and refunds."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import finite_or_null, is_finite
from tallymill.functions.times import parse_date
from tallymill.operators.ordering import running_totals
from tallymill.plans.trips.models import (
    PICKUP,
    filter_trips_with_passengers,
    with_times,
)
from tallymill.schemas import TRIP_COLUMNS


def audit_trip_quality(records: DataFrame) -> DataFrame:
    """Count valid records and rule violations per pickup date. A record can fail several rules."""
    violations = {
        "no_passengers": ~_null_to_false(F.col("passenger_count") > 0),
        "bad_times": ~_null_to_false(F.col("seconds") > 0),
        "bad_distance": ~_null_to_false(finite_or_null("trip_distance") > 0),
        "bad_fare": ~_null_to_false(finite_or_null("fare_amount") >= 0),
        "total_below_fare": _null_to_false(
            finite_or_null("total_amount") < finite_or_null("fare_amount")
        ),
    }
    flagged = with_times(records).withColumns(violations)
    return flagged.groupBy("trip_date").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(violation).alias(violation) for violation in violations],
        F.count_if(~reduce(or_, map(F.col, violations))).alias("sound_rows"),
    )


def audit_arrival_lag(records: DataFrame) -> DataFrame:
    """Count trips by vendor and arrival lag, in calendar days from pickup to ``received_at``.

    ``arrived_share`` is the cumulative fraction received within that lag, which indicates when a
    daily summary can be considered complete.
    """
    days_late = F.datediff(F.col("received_at").cast("date"), "trip_date")
    lag_counts = (
        with_times(filter_trips_with_passengers(records))
        .groupBy("vendor_id", days_late.alias("days_late"))
        .agg(F.count("trip_date").alias("trip_count"))
        .filter(F.col("trip_count") > 0)
    )
    cumulative_share = (F.col("trip_count_below") + F.col("trip_count")) / F.col(
        "trip_count_overall"
    )
    return running_totals(
        lag_counts, ["vendor_id"], "days_late", ["trip_count"], bands=[]
    ).select(*lag_counts.columns, cumulative_share.alias("arrived_share"))


def reconcile_refunds(records: DataFrame) -> DataFrame:
    """Reconcile refunds with charges per day. The daily summary counts each pair as two trips.

    A refund is a copy of its charge with both amounts negated. Duplicates count once, and records
    without a finite fare are excluded. ``kept_fare`` sums the charges that were not refunded, and
    ``unmatched_fare`` sums the refunds with no matching charge. Negating the refund amounts gives
    each pair the same grouping key, so one aggregation matches them without a join.
    """
    is_refund = F.col("is_refund")
    fare = F.col("fare_amount")
    normalized_amounts = {
        column: F.when(is_refund, -F.col(column)).otherwise(F.col(column))
        for column in ("fare_amount", "total_amount")
    }
    trips = (
        filter_trips_with_passengers(records)
        .filter(is_finite(fare))
        .withColumn("is_refund", fare < 0)
        .withColumns(normalized_amounts)
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.bool_or(~is_refund).alias("charged"),
            F.bool_or(is_refund).alias("refunded"),
        )
    )
    has_charge = F.col("charged")
    has_refund = F.col("refunded")
    return trips.groupBy(parse_date(PICKUP).alias("trip_date")).agg(
        F.count_if(has_charge).alias("charged_trips"),
        F.count_if(has_charge & has_refund).alias("refunded_trips"),
        F.count_if(~has_charge).alias("unmatched_refunds"),
        F.zeroifnull(F.sum(F.when(~has_refund, fare))).alias("kept_fare"),
        F.zeroifnull(F.sum(F.when(~has_charge, fare))).alias("unmatched_fare"),
    )


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
