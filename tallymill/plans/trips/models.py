"""Trip cleaning, staging and daily summary models, and their data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import lenient_cast
from tallymill.functions.times import parse_date, parse_timestamp, seconds_between
from tallymill.operators.checks import NOT_NULL, Check
from tallymill.operators.cleaning import StagingModel, filter_positive
from tallymill.operators.records import get_earliest_per_key
from tallymill.operators.summaries import summarize
from tallymill.schemas import TRIP_COLUMNS, TRIP_TYPES

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
REQUIRED_COLUMNS = (PICKUP, DROPOFF, "passenger_count")
TRIP_TOTALS = {"total_distance": "trip_distance", "total_fare": "fare_amount"}

TRIP_STAGING = StagingModel(
    sources={
        "pickup_datetime": PICKUP,
        "dropoff_datetime": DROPOFF,
        "passenger_count": "passenger_count",
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "total_amount": "total_amount",
    },
    types={},
    required=(),
)

TRIP_CHECKS = (
    *(Check("staging", column, NOT_NULL) for column in TRIP_STAGING.sources),
    Check("summary", "trip_date", NOT_NULL),
)


def cast_trips(raw: DataFrame) -> DataFrame:
    """Cast numeric trip columns from strings to their schema types. Invalid values become null."""
    numeric_columns = [
        name for name in raw.columns if TRIP_TYPES.get(name, "string") != "string"
    ]
    return raw.withColumns(
        {name: lenient_cast(name, TRIP_TYPES[name]) for name in numeric_columns}
    )


def filter_trips_with_passengers(trips: DataFrame) -> DataFrame:
    """Drop the trips whose passenger count is zero, negative or null."""
    return filter_positive(trips, "passenger_count")


def with_dates(trips: DataFrame) -> DataFrame:
    """Replace the pickup and dropoff timestamps with dates. Invalid values become null."""
    return trips.withColumns({name: parse_date(name) for name in (PICKUP, DROPOFF)})


def with_times(trips: DataFrame) -> DataFrame:
    """Add ``pickup`` and ``dropoff`` timestamps, the duration in ``seconds``, and ``trip_date``."""
    parsed = trips.withColumns(
        {"pickup": parse_timestamp(PICKUP), "dropoff": parse_timestamp(DROPOFF)}
    )
    return parsed.withColumns(
        {
            "seconds": seconds_between("pickup", "dropoff"),
            "trip_date": F.col("pickup").cast("date"),
        }
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with passengers and convert timestamps to dates, retaining duplicates and refunds."""
    return with_dates(filter_trips_with_passengers(trips))


def stage_trips(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the six trip staging columns."""
    return TRIP_STAGING.apply(cleaned, keep)


def daily_summary(staged: DataFrame) -> DataFrame:
    """Aggregate trip count, distance and fares by pickup date. Null dates form their own group."""
    renamed = staged.withColumnRenamed("pickup_datetime", "trip_date")
    return summarize(renamed, ["trip_date"], count="total_trips", sums=TRIP_TOTALS)


def first_arrivals(records: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the earliest received record and the record count as ``copies``.

    Records are duplicates if all nine trip columns match. Matching is null-safe, and NaN equals NaN.
    """
    order_by = ["received_at", "record_id"]
    return get_earliest_per_key(records, TRIP_COLUMNS, order_by, copies=F.count("*"))
