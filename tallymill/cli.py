"""Command-line interface with one subcommand per job.

The exit status is 0 on success, 1 if a stage or a check fails, and 2 for invalid arguments.
"""

from __future__ import annotations

import argparse
import datetime
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.catalog import QUERIES
from tallymill.jobs import daily_sheets, sales, trips
from tallymill.jobs.feed import Feed, NoDownloadError
from tallymill.jobs.lake import Lake
from tallymill.jobs.stages import Run
from tallymill.operators.checks import ChecksFailedError, enforce_checks
from tallymill.schemas import DOWNLOAD_SCHEMA, INPUT_SCHEMAS, SALES_CSV_COLUMNS
from tallymill.sinks.folders import overwrite_parquet
from tallymill.sources.csv_files import read_csv, stream_csv
from tallymill.sources.csv_texts import read_csv_texts
from tallymill.sources.downloads import read_download_files
from tallymill.sources.tables import read_input_at, stream_input
from tallymill.streaming import sales as sales_streams
from tallymill.streaming import trips as trip_streams
from tallymill.streaming.settings import FILES_PER_BATCH, limit_listing_parallelism

logger = logging.getLogger(__name__)

_ARGUMENT_SPECS = {
    **{table: dict(help=f"path of the {table} table") for table in INPUT_SCHEMAS},
    "cleaned": dict(help="Parquet folder written by the transform job"),
    "data_dir": dict(help="folder of input tables"),
    "downloads": dict(
        help="path of a table of downloads, or with --files a pattern of files"
    ),
    "input_path": dict(help="CSV file, folder or path pattern"),
    "input_paths": dict(nargs="+", help="CSV files, folders or path patterns"),
    "landing": dict(help="folder in which Parquet files arrive"),
    "output_path": dict(help="folder that belongs to this job"),
    "query": dict(choices=sorted(QUERIES), metavar="query", help="one of: %(choices)s"),
    "root": dict(help="folder under which the outputs are kept"),
    "--allow-empty": dict(
        action="store_true", help="go on even if no download is readable"
    ),
    "--append": dict(
        action="store_true", help="add to the table instead of replacing it"
    ),
    "--database": dict(help="catalog database; by default named after the root folder"),
    "--date": dict(
        type=datetime.date.fromisoformat, help="day to load; by default the newest"
    ),
    "--files": dict(action="store_true", help="read the downloads as files in storage"),
    "--interval": dict(
        help="keep running with this trigger interval, such as '1 minute'"
    ),
    "--max-files": dict(
        type=int, default=FILES_PER_BATCH, help="files per batch (%(default)s)"
    ),
    "--output": dict(
        help="new Parquet folder for the result; else its first rows are shown"
    ),
    "--retry-delay": dict(
        type=float, default=0, help="seconds before a failed stage is retried"
    ),
    "--run-id": dict(
        help="name of the run; give it again to finish a run that stopped"
    ),
    "--separator": dict(default=",", help="the character between fields (%(default)s)"),
    "--stop-after": dict(metavar="STAGE", help="stop once this stage has finished"),
}
_LAKE_ARGS = ("root", "--database")
_RUN_ARGS = ("--run-id", "--stop-after", "--retry-delay")
_STREAM_ARGS = ("root", "--interval", "--max-files")


class _Command(NamedTuple):
    name: str
    purpose: str
    arguments: Sequence[str]
    handler: Callable[[SparkSession, Namespace], object]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"tallymill {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        args.handler(spark, args)
    except (ChecksFailedError, NoDownloadError) as error:
        logger.error("%s", error)
        return 1
    except Exception:
        logger.exception("The job %s failed.", args.job)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each job."""
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for command in _build_commands():
        subparser = subparsers.add_parser(
            command.name, help=command.purpose, description=command.purpose
        )
        subparser.set_defaults(handler=command.handler)
        for argument in command.arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
    return parser


def _build_commands() -> list[_Command]:
    return [
        *_build_feed_commands(sales.SALES, sales.transform_sales, sales.refresh_sales),
        *_build_feed_commands(trips.TRIPS, trips.transform_trips, trips.refresh_trips),
        _build_command(
            "sales-daily",
            ["title_snapshots", *_LAKE_ARGS, "--date", *_RUN_ARGS],
            _handle_daily_refresh,
        ),
        _build_command(
            "sales-publish", ["title_snapshots", "output_path"], _handle_publish
        ),
        _build_command(
            "sales-by-header", ["input_paths", "output_path"], _handle_load_by_header
        ),
        _build_file_command("sales-compact", sales.compact_sales),
        _build_table_command("sales-quarantine", "title_sales", sales.quarantine_sales),
        _build_table_command(
            "sales-merge", "title_snapshots", daily_sheets.merge_batch
        ),
        _build_table_command(
            "sales-history", "title_snapshots", daily_sheets.update_history
        ),
        _build_table_command("trips-dedup", "taxi_trips", trips.deduplicate_trips),
        _build_table_command("trips-incremental", "taxi_trips", trips.load_new_batches),
        _build_command(
            "stream-sales-files", ["input_path", *_STREAM_ARGS], _handle_stream_files
        ),
        _build_stream_command(
            "stream-sales-summary", "title_sales", sales_streams.start_yearly_summary
        ),
        _build_stream_command(
            "stream-sales-titles", "title_snapshots", sales_streams.start_current_titles
        ),
        _build_stream_command(
            "stream-sales-checks", "title_snapshots", sales_streams.start_daily_checks
        ),
        _build_stream_command(
            "stream-trips-summary", "taxi_trips", trip_streams.start_daily_summary
        ),
        _build_stream_command(
            "stream-trips-dedup", "taxi_trips", trip_streams.start_deduplication
        ),
        _build_stream_command(
            "stream-trips-demand", "taxi_trips", trip_streams.start_zone_demand
        ),
        _build_command(
            "csv-load", ["input_path", "output_path", "--separator"], _handle_typed_load
        ),
        _build_command("query", ["query", "data_dir", "--output"], _handle_query),
    ]


def _build_command(
    name: str, arguments: Sequence[str], handler: Callable, *bound_args: object
) -> _Command:
    return _Command(
        name, _get_help_text(handler), arguments, partial(handler, *bound_args)
    )


def _get_help_text(function: Callable) -> str:
    """Return the first line of a function's docstring for use as command help text."""
    return (function.__doc__ or "").partition("\n")[0].replace("``", "")


def _build_feed_commands(
    feed: Feed, transform: Callable, refresh: Callable
) -> list[_Command]:
    download_args = ["downloads", *_LAKE_ARGS, "--files", "--allow-empty"]
    return [
        _build_command(
            f"{feed.name}-refresh",
            [*download_args, *_RUN_ARGS],
            _handle_refresh,
            refresh,
        ),
        _build_command(f"{feed.name}-ingest", download_args, _handle_ingest, feed),
        _build_file_command(f"{feed.name}-transform", transform),
        _build_command(
            f"{feed.name}-load",
            ["cleaned", *_LAKE_ARGS, "--append"],
            _handle_load,
            feed,
        ),
        _build_command(f"{feed.name}-models", _LAKE_ARGS, _handle_models, feed),
    ]


def _build_file_command(name: str, job: Callable) -> _Command:
    def handler(spark: SparkSession, args: Namespace) -> None:
        job(spark, args.input_path, args.output_path)

    return _Command(name, _get_help_text(job), ["input_path", "output_path"], handler)


def _build_table_command(name: str, table: str, job: Callable) -> _Command:
    def handler(spark: SparkSession, args: Namespace) -> None:
        job(_read_table(spark, args, table), args.output_path)

    return _Command(name, _get_help_text(job), [table, "output_path"], handler)


def _build_stream_command(name: str, table: str, start_stream: Callable) -> _Command:
    def handler(spark: SparkSession, args: Namespace) -> None:
        stream_df = stream_input(
            spark, args.landing, table, maxFilesPerTrigger=str(args.max_files)
        )
        with limit_listing_parallelism(spark):
            start_stream(stream_df, args.root, args.interval).wait()

    return _Command(
        name, _get_help_text(start_stream), ["landing", *_STREAM_ARGS], handler
    )


def _handle_refresh(refresh: Callable, spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline, from downloads to the validated summary."""
    downloads = _read_downloads(spark, args)
    lake = _lake_from_args(spark, args)
    _show_and_enforce_checks(
        refresh(
            downloads, lake, _run_config_from_args(args), allow_empty=args.allow_empty
        )
    )


def _handle_ingest(feed: Feed, spark: SparkSession, args: Namespace) -> None:
    """Extract downloads into the raw zone and print the glob pattern for the output files."""
    print(
        feed.ingest(
            _read_downloads(spark, args),
            _lake_from_args(spark, args),
            allow_empty=args.allow_empty,
        )
    )


def _handle_load(feed: Feed, spark: SparkSession, args: Namespace) -> None:
    """Load cleaned Parquet data into the warehouse table."""
    feed.load(args.cleaned, _lake_from_args(spark, args), append=args.append)


def _handle_models(feed: Feed, spark: SparkSession, args: Namespace) -> None:
    """Publish the staging and summary models, then run data quality checks."""
    _show_and_enforce_checks(feed.build_models(_lake_from_args(spark, args)))


def _handle_daily_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh every layer from one daily snapshot."""
    snapshots = _read_table(spark, args, "title_snapshots")
    _show_and_enforce_checks(
        daily_sheets.refresh_from_snapshot(
            snapshots,
            _lake_from_args(spark, args),
            args.date,
            _run_config_from_args(args),
        )
    )


def _handle_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest valid daily snapshot; exit with an error if a newer one is invalid."""
    report = daily_sheets.validate_and_publish(
        _read_table(spark, args, "title_snapshots"), args.output_path
    )
    latest_result = report.orderBy("snapshot_date", ascending=False).first()
    if latest_result and not latest_result.passed:
        raise ChecksFailedError(
            f"The sheet of {latest_result.snapshot_date} failed its checks; "
            f"the published date is {latest_result.published_date}."
        )


def _handle_load_by_header(spark: SparkSession, args: Namespace) -> None:
    """Clean and combine CSV files with different schemas, matching columns by name."""
    sales.load_sales_with_schema_drift(
        read_csv_texts(spark, args.input_paths), args.output_path
    )


def _handle_stream_files(spark: SparkSession, args: Namespace) -> None:
    """Clean sales CSV files as they arrive, processing each exactly once."""
    batch_size = str(args.max_files)
    stream_df = stream_csv(
        spark, args.input_path, SALES_CSV_COLUMNS, maxFilesPerTrigger=batch_size
    )
    with limit_listing_parallelism(spark):
        sales_streams.start_cleaning(stream_df, args.root, args.interval).wait()


def _handle_typed_load(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV files with a common header to Parquet, inferring numeric and timestamp types."""
    overwrite_parquet(
        read_csv(spark, args.input_path, args.separator), args.output_path
    )


def _handle_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _read_table(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return read_input_at(spark, getattr(args, table), table)


def _read_downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return read_download_files(spark, args.downloads)
    return spark.read.schema(DOWNLOAD_SCHEMA).parquet(args.downloads)


def _lake_from_args(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.root, args.database)


def _run_config_from_args(args: Namespace) -> Run:
    run_kwargs = {"run_id": args.run_id} if args.run_id else {}
    return Run(
        **run_kwargs, stop_after=args.stop_after, retry_delay_seconds=args.retry_delay
    )


def _show_and_enforce_checks(report: DataFrame | None) -> None:
    if report is not None:
        report.show(truncate=False)
        enforce_checks(report)
