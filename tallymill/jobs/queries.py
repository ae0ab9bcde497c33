"""Queries that run the readers, writers and batch jobs on a directory of input tables.

Each call uses a new directory under ``spark.checkpoint.dir`` and returns the data written there.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import daily_sheets, sales, trips
from tallymill.jobs.feed import Feed
from tallymill.jobs.lake import Lake
from tallymill.jobs.sales import SALES
from tallymill.jobs.stages import Run
from tallymill.jobs.trips import TRIPS
from tallymill.operators.checks import collect_failed_checks
from tallymill.operators.profiling import infer_types
from tallymill.plans.sales.daily import SALES_SNAPSHOT_SPEC
from tallymill.plans.sales.models import clean_sales, stage_sales, yearly_summary
from tallymill.plans.trips.models import clean_trips
from tallymill.schemas import SALES_CSV_COLUMNS
from tallymill.scratch import new_scratch_path
from tallymill.sinks.folders import (
    write_raw,
    read_raw,
    read_parquet,
    read_raw_with_file_name,
    overwrite_parquet,
)
from tallymill.sources.csv_files import scan_csv
from tallymill.sources.csv_texts import header_drift
from tallymill.sources.downloads import audit_downloads, read_current_rows
from tallymill.sources.stored_files import (
    filter_csv_files,
    restore_csv_folder,
    get_original_path,
)
from tallymill.sources.tables import read_input

logger = logging.getLogger(__name__)


def csv_scan_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files matching ``raw/*.csv`` into one DataFrame, keeping each row's source path."""
    raw_df = scan_csv(spark, _restore_raw_files(spark, data_dir), SALES_CSV_COLUMNS)
    return raw_df.withColumn(
        "file_path", get_original_path(F.col("file_path"), depth=2)
    )


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the raw sales files using a full scan."""
    raw_df = scan_csv(spark, _restore_raw_files(spark, data_dir), SALES_CSV_COLUMNS)
    return infer_types(raw_df.drop("file_path"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSV headers that differ from the sales schema and could cause misaligned columns."""
    files = read_input(spark, data_dir, "sales_files")
    return header_drift(
        files.filter(F.col("file_path").endswith(".csv")), SALES_CSV_COLUMNS
    )


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales files with schema drift into a single cleaned dataset."""
    files = filter_csv_files(
        read_input(spark, data_dir, "sales_files"), ["raw", "incoming"]
    )
    return sales.load_sales_with_schema_drift(files, new_scratch_path(spark, "cleaned"))


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales records directly from the current zip archives."""
    return read_current_rows(
        read_input(spark, data_dir, "sales_archives"), SALES.packaging
    )


def gzip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trip records directly from the current downloads, gzipped or uncompressed."""
    return read_current_rows(read_input(spark, data_dir, "trip_files"), TRIPS.packaging)


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's line count and whether it is used, superseded or unreadable."""
    sales_audit, trips_audit = (
        audit_downloads(read_input(spark, data_dir, table), feed.packaging)
        .select(F.lit(table).alias("source"), "*")
        .drop("problem")
        for table, feed in [("sales_archives", SALES), ("trip_files", TRIPS)]
    )
    return sales_audit.unionByName(trips_audit)


def raw_zone_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw sales records to a raw zone as CSV and read them back."""
    sales_df = read_input(spark, data_dir, "title_sales").toDF(*SALES_CSV_COLUMNS)
    raw_glob = write_raw(sales_df, new_scratch_path(spark, "raw"))
    return read_raw(spark, raw_glob, SALES_CSV_COLUMNS)


def parquet_scan_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned sales data and read the ``*.parquet`` files using their embedded schema."""
    cleaned_path = new_scratch_path(spark, "cleaned")
    overwrite_parquet(
        clean_sales(read_input(spark, data_dir, "title_sales")), cleaned_path
    )
    return read_parquet(spark, cleaned_path)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned sales data into the warehouse and read the table by name."""
    return _create_sales_lake(spark, data_dir).warehouse.read(SALES.name)


def model_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging model as a view over the warehouse table and read it by name."""
    return SALES.publish_staging(_create_sales_lake(spark, data_dir))


def sales_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sales data from downloaded zip archives and write it unchanged to the raw zone."""
    return _ingest(SALES, read_input(spark, data_dir, "sales_archives"))


def sales_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sales files, and write the cleaned rows and the totals per genre."""
    raw_glob = _restore_raw_files(spark, data_dir)
    output_path = new_scratch_path(spark, "processed")
    return sales.transform_sales(spark, raw_glob, output_path, allow_empty=True)


def sales_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales models from the warehouse table and run their seven data quality checks."""
    return SALES.build_models(_create_sales_lake(spark, data_dir))


def sales_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sales pipeline, from downloaded zip archives to a validated yearly summary."""
    archives = read_input(spark, data_dir, "sales_archives")
    lake = Lake.in_scratch(spark)
    report = sales.refresh_sales(archives, lake, allow_empty=True)
    return _read_summary_with_failure_count(SALES, lake, report).orderBy("year")


def sales_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the cleaning stage, resume it, and reconcile the stored layers."""
    archives = read_input(spark, data_dir, "sales_archives")
    lake, run = Lake.in_scratch(spark), Run()
    for attempt in (dataclasses.replace(run, stop_after="cleaned"), run):
        sales.refresh_sales(archives, lake, attempt, allow_empty=True)
    return sales.reconcile_layers(lake)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows rejected during cleaning, along with their rejection reasons."""
    sales_df = read_input(spark, data_dir, "title_sales")
    return sales.quarantine_sales(sales_df, new_scratch_path(spark, "processed"))


def sales_partitioned_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw sales files into a cleaned table partitioned by year."""
    raw_glob = _restore_raw_files(spark, data_dir)
    return sales.compact_sales(
        spark, raw_glob, new_scratch_path(spark, "by_year"), allow_empty=True
    )


def sales_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the last two daily refreshes, the second overwriting the first; return the summary."""
    snapshots = read_input(spark, data_dir, "title_snapshots")
    lake = Lake.in_scratch(spark)
    dates = SALES_SNAPSHOT_SPEC.dates(snapshots)
    for date in dates[-2:]:
        daily_sheets.refresh_from_snapshot(snapshots, lake, date)
    if dates:
        summary = lake.warehouse.read(SALES.summary_table)
    else:
        summary = yearly_summary(stage_sales(clean_sales(snapshots)))
    loaded_date = F.lit(max(dates, default=None)).cast("date").alias("snapshot_date")
    return summary.select(loaded_date, "*").orderBy("year")


def sales_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily snapshots before publishing so that consumers see the latest valid table."""
    snapshots = read_input(spark, data_dir, "title_snapshots")
    return daily_sheets.validate_and_publish(snapshots, new_scratch_path(spark, "gate"))


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current titles from rows received before the latest date, then upsert the rest."""
    snapshots = read_input(spark, data_dir, "title_snapshots")
    root = new_scratch_path(spark, "titles")
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0]
    is_initial_batch = F.col("received_at") < F.lit(latest_date).cast("timestamp_ntz")
    daily_sheets.merge_batch(snapshots.filter(is_initial_batch), root)
    return daily_sheets.merge_batch(snapshots.filter(~is_initial_batch), root)


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 title history from earlier snapshots, then add the latest incrementally."""
    snapshots = read_input(spark, data_dir, "title_snapshots")
    root = new_scratch_path(spark, "history")
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0]
    daily_sheets.update_history(
        snapshots.filter(F.col("snapshot_date") < latest_date), root
    )
    return daily_sheets.update_history(snapshots, root)


def trip_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip downloads into the raw zone, decompressing gzip regardless of file name."""
    return _ingest(TRIPS, read_input(spark, data_dir, "trip_files"))


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files, convert timestamps to dates and drop trips without passengers."""
    lake = Lake.in_scratch(spark)
    raw_glob = TRIPS.ingest(
        read_input(spark, data_dir, "trip_files"), lake, allow_empty=True
    )
    return trips.transform_trips(spark, raw_glob, lake.cleaned)


def trip_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip models from the warehouse table and run their seven data quality checks."""
    lake = Lake.in_scratch(spark)
    TRIPS.store(clean_trips(read_input(spark, data_dir, "taxi_trips")), lake)
    return TRIPS.build_models(lake)


def trip_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full trip pipeline, from downloaded files to a validated daily summary."""
    downloads = read_input(spark, data_dir, "trip_files")
    lake = Lake.in_scratch(spark)
    report = trips.refresh_trips(downloads, lake, allow_empty=True)
    return _read_summary_with_failure_count(TRIPS, lake, report)


def trip_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips incrementally by arrival month, updating dates with late-arriving records."""
    trips_df = read_input(spark, data_dir, "taxi_trips")
    return trips.load_new_batches(trips_df, new_scratch_path(spark, "trips"))


def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip records, keeping the earliest arrival."""
    trips_df = read_input(spark, data_dir, "taxi_trips")
    return trips.deduplicate_trips(trips_df, new_scratch_path(spark, "trips"))


def _restore_raw_files(spark: SparkSession, data_dir: str) -> str:
    return restore_csv_folder(read_input(spark, data_dir, "sales_files"), "raw")


def _create_sales_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.in_scratch(spark)
    SALES.store(clean_sales(read_input(spark, data_dir, "title_sales")), lake)
    return lake


def _ingest(feed: Feed, downloads: DataFrame) -> DataFrame:
    spark = downloads.sparkSession
    raw_glob = feed.ingest(downloads, Lake.in_scratch(spark), allow_empty=True)
    return read_raw_with_file_name(spark, raw_glob, feed.packaging.columns)


def _read_summary_with_failure_count(
    feed: Feed, lake: Lake, report: DataFrame
) -> DataFrame:
    if failure_count := len(collect_failed_checks(report)):
        logger.error(
            "The run failed %d checks; see %s.", failure_count, lake.check_report
        )
    return lake.warehouse.read(feed.summary_table).withColumn(
        "failed_checks", F.lit(failure_count)
    )
