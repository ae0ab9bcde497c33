"""Taxi trip pipeline jobs, from downloaded files to the validated daily summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.jobs.feed import Feed
from tallymill.jobs.lake import Lake
from tallymill.jobs.stages import Run, Stage
from tallymill.operators.joins import null_safe_join
from tallymill.operators.records import get_latest_per_key
from tallymill.plans.trips.descriptions import (
    STAGING_DESCRIPTION,
    SUMMARY_DESCRIPTION,
    TABLE_DESCRIPTION,
)
from tallymill.plans.trips.models import (
    PICKUP,
    REQUIRED_COLUMNS,
    TRIP_CHECKS,
    TRIP_STAGING,
    TRIP_TOTALS,
    cast_trips,
    clean_trips,
    daily_summary,
    first_arrivals,
)
from tallymill.schemas import TRIP_COLUMNS
from tallymill.sinks.folders import is_complete, overwrite_parquet, create_writer
from tallymill.sinks.versioned import VersionedTable
from tallymill.sources.csv_files import MissingColumnsError, scan_by_header
from tallymill.sources.packaging import GzippedCsv

TRIPS = Feed(
    name="trips",
    packaging=GzippedCsv(TRIP_COLUMNS),
    staging=TRIP_STAGING,
    summarize=daily_summary,
    checks=TRIP_CHECKS,
    about_table=TABLE_DESCRIPTION,
    about_staging=STAGING_DESCRIPTION,
    about_summary=SUMMARY_DESCRIPTION,
)


def transform_trips(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Clean the trip CSV files at ``input_path`` and write them to ``output_path`` as Parquet.

    Column names come from the header, which all files must share. Fails before overwriting anything
    if it lacks either timestamp or the passenger count. Unknown columns are kept as strings.
    """
    raw_df = scan_by_header(spark, input_path)
    if missing_columns := [
        name for name in REQUIRED_COLUMNS if name not in raw_df.columns
    ]:
        raise MissingColumnsError(
            f"The files at {input_path} lack {', '.join(missing_columns)}."
        )
    return _write_cleaned_trips(raw_df.drop("file_name"), output_path)


def refresh_trips(
    downloads: DataFrame,
    lake: Lake,
    run: Run | None = None,
    *,
    allow_empty: bool = False,
) -> DataFrame | None:
    """Rebuild every layer from the current downloads; see :meth:`Feed.ingest` and ``refresh``."""

    def write_cleaned() -> None:
        _write_cleaned_trips(TRIPS.read_raw(lake), lake.cleaned)

    upstream_stages = [
        Stage(
            "raw",
            lake.raw,
            lambda: TRIPS.ingest(downloads, lake, allow_empty=allow_empty),
        ),
        Stage("cleaned", lake.cleaned, write_cleaned),
    ]
    return TRIPS.refresh(upstream_stages, lake, run)


def deduplicate_trips(records_df: DataFrame, folder: str) -> DataFrame:
    """Deduplicate trips, keeping the first record of each, and overwrite ``folder``.

    Returns the written records, with the number of occurrences of each trip in ``copies``.
    """
    return overwrite_parquet(first_arrivals(records_df), folder)


def load_new_batches(records_df: DataFrame, root: str) -> DataFrame:
    """Incrementally load trip records in one batch per arrival month, oldest first.

    ``records_df`` may hold the full history or only new records; an existing ``record_id`` is
    updated. The input is scanned twice, however many months it spans: once to fingerprint each
    month, and once to write the months with no marker under ``<root>/finished`` as one delivery.
    An interrupted run resumes at the batch it was processing. Returns the stored daily summary.
    """
    spark = records_df.sparkSession
    month = F.format_string("%04d-%02d", F.year("received_at"), F.month("received_at"))
    batched_df = records_df.withColumn("batch", month)
    fingerprint = F.hex(
        F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64(*records_df.columns)))
    )
    marker_paths = {
        batch: storage.join(root, "finished", f"{batch}_{digest}")
        for batch, digest in sorted(
            batched_df.groupBy("batch").agg(fingerprint).collect()
        )
    }
    if pending_batches := [
        batch for batch, path in marker_paths.items() if not storage.exists(spark, path)
    ]:
        delivery_path = storage.join(
            root, "deliveries", f"{len(_list_delivery_paths(spark, root)):010d}"
        )
        create_writer(
            batched_df.filter(month.isin(pending_batches)), "error"
        ).partitionBy("batch").parquet(delivery_path)
    for batch in pending_batches:
        _commit_batch(spark, batch, root)
        storage.touch(spark, marker_paths[batch])

    summary_table = _get_summary_table(spark, root)
    if not summary_table.exists():
        return _merge_daily_totals(_aggregate_daily_totals(clean_trips(records_df)))
    return summary_table.read().filter("total_trips > 0")


def _list_delivery_paths(spark: SparkSession, root: str) -> list[str]:
    folder = storage.join(root, "deliveries")
    return [storage.join(folder, name) for name in storage.list_names(spark, folder)]


def _commit_batch(spark: SparkSession, batch: str, root: str) -> None:
    """Rebuild a monthly batch from all its deliveries and upsert the affected summary dates.

    A batch overwrites one partition of ``trips`` and one of ``day_totals``. Both are derived from
    immutable deliveries, so it is safe to interrupt and retry at any point. Every date that the
    batch contains, or previously contained, is re-aggregated from the daily totals of all batches.
    """
    partition = f"batch={batch}"
    delivery_paths = [
        path for path in _list_delivery_paths(spark, root) if is_complete(spark, path)
    ]
    partition_paths = [
        storage.join(delivery_path, partition) for delivery_path in delivery_paths
    ]
    delivery_dfs = [
        spark.read.parquet(path).withColumn("delivery", F.lit(delivery_index))
        for delivery_index, path in enumerate(partition_paths)
        if storage.exists(spark, path)
    ]
    all_versions_df = reduce(DataFrame.unionByName, delivery_dfs)
    latest_df = (
        get_latest_per_key(all_versions_df, ["record_id"], ["delivery"])
        if delivery_dfs[1:]
        else all_versions_df
    )

    cleaned_df = clean_trips(latest_df.drop("delivery"))
    trips_df = overwrite_parquet(cleaned_df, storage.join(root, "trips", partition))
    totals_df = overwrite_parquet(
        _aggregate_daily_totals(trips_df), storage.join(root, "day_totals", partition)
    )
    all_totals_df = spark.read.schema(totals_df.schema).parquet(
        storage.join(root, "day_totals")
    )
    affected_dates_df = (
        clean_trips(all_versions_df).select(F.col(PICKUP).alias("trip_date")).distinct()
    )
    affected_totals_df = null_safe_join(
        affected_dates_df, all_totals_df, ["trip_date"], "left"
    )
    _get_summary_table(spark, root).upsert(
        _merge_daily_totals(affected_totals_df), batch
    )


def _write_cleaned_trips(raw_df: DataFrame, folder: str) -> DataFrame:
    return overwrite_parquet(clean_trips(cast_trips(raw_df)), folder)


def _get_summary_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, storage.join(root, "summary"), ["trip_date"])


def _aggregate_daily_totals(cleaned_df: DataFrame) -> DataFrame:
    return cleaned_df.groupBy(F.col(PICKUP).alias("trip_date")).agg(
        F.count("*").alias("total_trips"),
        *[F.sum(column).alias(name) for name, column in TRIP_TOTALS.items()],
        F.max("received_at").alias("last_received_at"),
    )


def _merge_daily_totals(daily_totals_df: DataFrame) -> DataFrame:
    return daily_totals_df.groupBy("trip_date").agg(
        F.zeroifnull(F.sum("total_trips")).alias("total_trips"),
        *[F.sum(name).alias(name) for name in TRIP_TOTALS],
        F.count("total_trips").alias("batch_count"),
        F.max("last_received_at").alias("last_received_at"),
    )
