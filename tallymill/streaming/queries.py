"""Queries that run a streaming job on a directory of input tables and return its output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.functions.times import epoch_seconds
from tallymill.schemas import SALES_CSV_COLUMNS
from tallymill.scratch import new_scratch_path
from tallymill.sources.csv_files import stream_csv
from tallymill.sources.stored_files import (
    filter_csv_files,
    restore_files,
    get_original_path,
)
from tallymill.sources.tables import read_input, stream_input
from tallymill.streaming import sales, trips
from tallymill.streaming.outputs import StreamingJob
from tallymill.streaming.replay import replay
from tallymill.streaming.settings import FILES_PER_BATCH, limit_listing_parallelism


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw sales files as they arrive and append each to the cleaned output exactly once."""
    root = new_scratch_path(spark, "stream")
    storage.make_folder(spark, storage.join(root, "raw"))

    def start_job() -> StreamingJob:
        raw_sales = stream_csv(
            spark, storage.join(root, "raw", "*.csv"), SALES_CSV_COLUMNS
        )
        with_original_paths = raw_sales.withColumn(
            "file_path", get_original_path(F.col("file_path"), depth=2)
        )
        return sales.start_cleaning(with_original_paths, root)

    files = filter_csv_files(read_input(spark, data_dir, "sales_files"), ["raw"])
    with limit_listing_parallelism(spark):
        return replay(
            files,
            epoch_seconds("landed_at"),
            partial(restore_files, root=root),
            start_job,
        )


def stream_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the yearly sales summary from a stream of sales records."""
    return _stream_table(spark, data_dir, "title_sales", sales.start_yearly_summary)


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each title from out-of-order daily snapshot rows."""
    return _stream_table(spark, data_dir, "title_snapshots", sales.start_current_titles)


def stream_sales_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rank and global sales checks on each daily snapshot as its rows arrive."""
    return _stream_table(spark, data_dir, "title_snapshots", sales.start_daily_checks)


def stream_daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily trip summary, including late-arriving records."""
    return _stream_table(spark, data_dir, "taxi_trips", trips.start_daily_summary)


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips, even when a duplicate arrives weeks later."""
    return _stream_table(spark, data_dir, "taxi_trips", trips.start_deduplication)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in sliding one-hour windows, using only records received on time."""
    return _stream_table(spark, data_dir, "taxi_trips", trips.start_zone_demand)


def _stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame, str], StreamingJob],
) -> DataFrame:
    """Run a streaming job on an input table, reading its file or directory in place."""
    # The streaming file source can only read a single file through a glob pattern.
    pattern = storage.join(data_dir, f"{{{table}.parquet}}")
    options = {"basePath": data_dir, "maxFilesPerTrigger": str(FILES_PER_BATCH)}
    job = start(
        stream_input(spark, pattern, table, **options),
        new_scratch_path(spark, "stream"),
    )
    job.wait()
    return job.result()
