"""Pipeline steps shared by both feeds: ingest, load the warehouse, publish models and validate."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.jobs.lake import Lake
from tallymill.jobs.stages import Run, Stage
from tallymill.operators.checks import Check, run_checks
from tallymill.operators.cleaning import StagingModel
from tallymill.sinks.folders import (
    write_raw_with_file_name,
    get_raw_glob,
    read_parquet,
    overwrite_parquet,
    require_complete,
)
from tallymill.sinks.warehouse import TableDescription
from tallymill.sources.csv_files import scan_csv
from tallymill.sources.downloads import read_current_rows, inspect_downloads
from tallymill.sources.packaging import FileFormat

logger = logging.getLogger(__name__)


class NoDownloadError(RuntimeError):
    """Raised when no download is readable, to avoid overwriting valid data with empty output."""


@dataclass(frozen=True)
class Feed:
    """A feed's file format, models and data quality checks.

    The warehouse contains the cleaned table ``<name>``, the view ``<name>_staging`` over that
    table, and the summary table ``<name>_summary``.
    """

    name: str
    packaging: FileFormat
    staging: StagingModel
    summarize: Callable[[DataFrame], DataFrame]
    checks: Sequence[Check]
    about_table: TableDescription
    about_staging: TableDescription
    about_summary: TableDescription

    @property
    def staging_view(self) -> str:
        """The name of the staging model."""
        return f"{self.name}_staging"

    @property
    def summary_table(self) -> str:
        """The name of the summary model."""
        return f"{self.name}_summary"

    def ingest(
        self, downloads: DataFrame, lake: Lake, *, allow_empty: bool = False
    ) -> str:
        """Overwrite the raw zone with the current downloads and return its file glob pattern.

        Unreadable downloads are skipped and their errors are recorded in the download report.
        If no download is readable, :class:`NoDownloadError` is raised before any data is
        overwritten, unless ``allow_empty`` is set.
        """
        report = overwrite_parquet(
            inspect_downloads(downloads, self.packaging), lake.download_report
        )
        readable_count, unreadable_count = report.agg(
            F.count("data_lines"), F.count("problem")
        ).first()
        if unreadable_count:
            logger.warning(
                "%d downloads are unreadable; see %s.",
                unreadable_count,
                lake.download_report,
            )
        if not readable_count and not allow_empty:
            raise NoDownloadError(
                f"None of the {unreadable_count} downloads found is readable."
            )
        return write_raw_with_file_name(
            read_current_rows(downloads, self.packaging, report), lake.raw
        )

    def read_raw(self, lake: Lake) -> DataFrame:
        """Verify that the raw zone write completed, then read the feed's columns as strings."""
        require_complete(lake.spark, lake.raw)
        return scan_csv(
            lake.spark, get_raw_glob(lake.raw), self.packaging.columns
        ).drop("file_path")

    def load(self, cleaned_path: str, lake: Lake, *, append: bool = False) -> DataFrame:
        """Overwrite or append to the warehouse table from completed Parquet output; return it."""
        self.store(read_parquet(lake.spark, cleaned_path), lake, append=append)
        return lake.warehouse.read(self.name)

    def store(self, cleaned_df: DataFrame, lake: Lake, *, append: bool = False) -> None:
        """Write cleaned rows to the warehouse table in overwrite or append mode."""
        write_table = lake.warehouse.append if append else lake.warehouse.replace
        write_table(self.name, cleaned_df, self.about_table)

    def publish_staging(self, lake: Lake) -> DataFrame:
        """Publish the staging view over the warehouse table and return it."""
        warehouse = lake.warehouse
        warehouse.register(self.name)
        query = self.staging.sql(warehouse.full_name(self.name))
        warehouse.publish_view(self.staging_view, query, self.about_staging)
        return warehouse.read(self.staging_view)

    def build_models(self, lake: Lake) -> DataFrame:
        """Publish both models and run their data quality checks. Write and return the report.

        The models stay published if a check fails; the caller is responsible for failing the run.
        """
        staged_df = self.publish_staging(lake)
        lake.warehouse.replace(
            self.summary_table, self.summarize(staged_df), self.about_summary
        )
        models = {
            "staging": staged_df,
            "summary": lake.warehouse.read(self.summary_table),
        }
        return overwrite_parquet(run_checks(models, self.checks), lake.check_report)

    def refresh(
        self, upstream: Sequence[Stage], lake: Lake, run: Run | None
    ) -> DataFrame | None:
        """Run the ``upstream`` stages to produce cleaned data, then load, model and validate it.

        Returns the check report, or None if the run is configured to stop before producing it.
        """
        table_path = lake.warehouse.folder(self.name)
        stages = [
            *upstream,
            Stage("warehouse", table_path, lambda: self.load(lake.cleaned, lake)),
            Stage("models", lake.check_report, lambda: self.build_models(lake)),
        ]
        if not (run or Run()).execute(lake.spark, stages):
            return None
        if not lake.warehouse.has(self.staging_view):
            # A previous session completed all stages, but its catalog entries did not persist.
            self.publish_staging(lake)
            lake.warehouse.register(self.summary_table)
        return read_parquet(lake.spark, lake.check_report)
