"""Streaming jobs for trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import as_utc_instant, as_timestamp_ntz, parse_timestamp
from tallymill.plans.trips.models import (
    PICKUP,
    clean_trips,
    daily_summary,
    stage_trips,
    filter_trips_with_passengers,
)
from tallymill.schemas import TRIP_COLUMNS, TRIP_TYPES
from tallymill.streaming.outputs import (
    StreamingJob,
    accumulate_totals,
    append_rows,
    get_state_partition_count,
    upsert_updates,
)
from tallymill.streaming.settings import use_rocksdb_state_store

MAX_ON_TIME_HOURS = 24
_NUM_SALT_BUCKETS = 4096


def start_daily_summary(
    records: DataFrame, root: str, interval: str | None = None
) -> StreamingJob:
    """Maintain the daily trip summary in ``<root>/summary``.

    The state holds one row per date, so no watermark is needed and late trips are never dropped.
    """
    summary = daily_summary(stage_trips(clean_trips(records)))
    return upsert_updates(summary, ["trip_date"], root, "summary", interval)


def start_deduplication(
    records: DataFrame, root: str, interval: str | None = None
) -> StreamingJob:
    """Deduplicate trips that have passengers and append them to ``<root>/trips``.

    Duplicates can arrive at any time, so a 16-byte digest of every trip stays in the state store.
    Deduplication runs in two stages, first by digest and salt and then by digest alone, to spread
    a heavily duplicated trip across many tasks. The retained record keeps its original values.
    """
    # Adding zero normalizes -0.0 to 0.0, so numerically equal values get the same digest.
    dedup_columns = [
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in TRIP_TYPES.items()
    ]
    digest = F.unhex(
        F.substring(F.sha2(F.to_json(F.struct(*dedup_columns)), 256), 1, 32)
    )
    salt = F.pmod(F.hash("record_id"), _NUM_SALT_BUCKETS)
    # Digests are incompressible, so add the digest column only after the first shuffle. Carry it
    # through the second stage to avoid computing it two more times.
    deduplicated_trips = (
        filter_trips_with_passengers(records)
        .repartition(
            get_state_partition_count(records.sparkSession, root, "trips"), digest, salt
        )
        .withColumns({"trip": digest, "salt": salt})
        .dropDuplicates(["trip", "salt"])
        .dropDuplicates(["trip"])
        .select("record_id", *TRIP_COLUMNS)
    )
    with use_rocksdb_state_store(records.sparkSession):
        return append_rows(deduplicated_trips, root, "trips", interval)


def start_zone_demand(
    records: DataFrame, root: str, interval: str | None = None
) -> StreamingJob:
    """Count pickups per zone in one-hour windows that slide every 15 minutes.

    Records received within 24 hours after pickup are counted in ``<root>/windows``, regardless of
    when their file arrives. Other records with a pickup time are written to ``<root>/untimely``.
    """
    trips = (
        filter_trips_with_passengers(records)
        .withColumn("pickup", parse_timestamp(PICKUP))
        .dropna(subset="pickup")
    )
    deadline = F.col("pickup") + F.make_dt_interval(hours=F.lit(MAX_ON_TIME_HOURS))
    is_on_time = F.col("received_at").between(F.col("pickup"), deadline)
    window = F.window(as_utc_instant("pickup"), "1 hour", "15 minutes")
    pickups = (
        trips.filter(is_on_time)
        .withColumn("window", window)
        .select(
            as_timestamp_ntz("window.start").alias("window_start"),
            "pu_location_id",
            F.lit(1).alias("total_trips"),
            F.col("passenger_count").alias("total_passengers"),
        )
    )
    demand_job = accumulate_totals(
        pickups, ["window_start", "pu_location_id"], root, "windows", interval
    )
    try:
        untimely_job = append_rows(
            trips.filter(~is_on_time).drop("pickup"), root, "untimely", interval
        )
    except Exception:
        demand_job.stop()
        raise
    return StreamingJob([*demand_job.queries, *untimely_job.queries], demand_job.result)
