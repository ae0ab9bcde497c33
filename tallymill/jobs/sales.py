"""Sales pipeline jobs, from downloaded archives to the validated yearly summary."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.functions.casts import lenient_float
from tallymill.jobs.feed import Feed
from tallymill.jobs.lake import Lake
from tallymill.jobs.stages import Run, Stage
from tallymill.plans.sales.descriptions import (
    STAGING_DESCRIPTION,
    SUMMARY_DESCRIPTION,
    TABLE_DESCRIPTION,
)
from tallymill.plans.sales.models import (
    REQUIRED_COLUMNS,
    SALES_CHECKS,
    SALES_STAGING,
    clean_sales,
    get_rejected_sales,
    genre_sales,
    yearly_summary,
)
from tallymill.schemas import SALES_CSV_COLUMNS, SALES_ZIP_MEMBER
from tallymill.sinks.folders import read_parquet, overwrite_parquet
from tallymill.sources.csv_files import (
    parse_data_lines,
    is_reordered_header,
    require_header_columns,
    scan_csv,
    scan_lines,
)
from tallymill.sources.csv_texts import parse_rows_by_header
from tallymill.sources.packaging import ZippedCsv

logger = logging.getLogger(__name__)

SALES = Feed(
    name="sales",
    packaging=ZippedCsv(SALES_CSV_COLUMNS, SALES_ZIP_MEMBER),
    staging=SALES_STAGING,
    # Stored tables do not preserve row order, so sorting is left to readers.
    summarize=partial(yearly_summary, ordered=False),
    checks=SALES_CHECKS,
    about_table=TABLE_DESCRIPTION,
    about_staging=STAGING_DESCRIPTION,
    about_summary=SUMMARY_DESCRIPTION,
)


def transform_sales(
    spark: SparkSession, input_path: str, output_path: str, *, allow_empty: bool = False
) -> DataFrame:
    """Clean the CSV files at ``input_path`` and write the ``cleaned`` and ``genre_sales`` folders.

    Returns the written genre totals. They are aggregated from the cleaned Parquet, so the CSV is
    parsed only once. Fails before overwriting anything if a required column is missing from every
    header. Input with no header also fails unless ``allow_empty`` is set. Columns are read by
    position, so a warning is logged for headers with a different column order.
    """
    require_header_columns(spark, input_path, REQUIRED_COLUMNS, allow_empty=allow_empty)
    observation = Observation()
    reordered_path = F.when(is_reordered_header(SALES_CSV_COLUMNS), F.col("file_path"))
    lines_df = scan_lines(spark, input_path).observe(
        observation,
        F.count(reordered_path).alias("files"),
        F.min(reordered_path).alias("example"),
    )
    raw_df = parse_data_lines(lines_df, SALES_CSV_COLUMNS).drop("file_path")
    cleaned_df = overwrite_parquet(
        clean_sales(raw_df), storage.join(output_path, "cleaned")
    )
    if observation.get.get("files"):
        logger.warning(
            "%(files)d files, such as %(example)s, reorder the columns.",
            observation.get,
        )
    return overwrite_parquet(
        genre_sales(cleaned_df), storage.join(output_path, "genre_sales")
    )


def refresh_sales(
    archives_df: DataFrame,
    lake: Lake,
    run: Run | None = None,
    *,
    allow_empty: bool = False,
) -> DataFrame | None:
    """Rebuild every layer from the current archives; see :meth:`Feed.ingest` and ``refresh``."""

    def write_cleaned() -> None:
        overwrite_parquet(clean_sales(SALES.read_raw(lake)), lake.cleaned)

    upstream_stages = [
        Stage(
            "raw",
            lake.raw,
            lambda: SALES.ingest(archives_df, lake, allow_empty=allow_empty),
        ),
        Stage("cleaned", lake.cleaned, write_cleaned),
        build_genre_stage(lake),
    ]
    return SALES.refresh(upstream_stages, lake, run)


def build_genre_stage(lake: Lake) -> Stage:
    """Build the stage that aggregates the lake's cleaned sales by genre."""

    def write_genre_sales() -> None:
        overwrite_parquet(
            genre_sales(read_parquet(lake.spark, lake.cleaned)), lake.genre_sales
        )

    return Stage("genre_sales", lake.genre_sales, write_genre_sales)


def reconcile_layers(lake: Lake) -> DataFrame:
    """Return each layer's row count and total global sales, to detect lost or duplicated rows.

    The sales total should match across all layers except raw, which still contains the rows that
    cleaning drops.
    """
    spark, warehouse = lake.spark, lake.warehouse
    layers = {
        "raw": (SALES.read_raw(lake), lenient_float("Global_Sales")),
        "cleaned": (read_parquet(spark, lake.cleaned), "Global_Sales"),
        "genre_sales": (read_parquet(spark, lake.genre_sales), "Total_Global_Sales"),
        "warehouse": (warehouse.read(SALES.name), "Global_Sales"),
        "staging": (warehouse.read(SALES.staging_view), "global_sales"),
        "summary": (warehouse.read(SALES.summary_table), "total_global_sales"),
    }
    layer_totals = [
        layer_df.agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.sum(sales_col).alias("total_global_sales"),
        )
        for layer, (layer_df, sales_col) in layers.items()
    ]
    return reduce(DataFrame.unionByName, layer_totals)


def quarantine_sales(raw: DataFrame, output_path: str) -> DataFrame:
    """Write valid rows to the ``cleaned`` folder and rejected rows to ``quarantine``.

    Returns the written quarantine rows, with their original values and a rejection reason.
    """
    overwrite_parquet(clean_sales(raw), storage.join(output_path, "cleaned"))
    return overwrite_parquet(
        get_rejected_sales(raw), storage.join(output_path, "quarantine")
    )


def load_sales_with_schema_drift(files_df: DataFrame, folder: str) -> DataFrame:
    """Clean CSV files with differing schemas into one folder, matching columns by header name."""
    return overwrite_parquet(
        clean_sales(parse_rows_by_header(files_df, SALES_CSV_COLUMNS)), folder
    )


def compact_sales(
    spark: SparkSession, input_path: str, folder: str, *, allow_empty: bool = False
) -> DataFrame:
    """Clean and compact many small CSV files into a Parquet table partitioned by year.

    Returns each year's row count, total sales, and number of source and output files.
    The input is validated first, as in :func:`transform_sales`.
    """
    require_header_columns(spark, input_path, REQUIRED_COLUMNS, allow_empty=allow_empty)
    cleaned_df = clean_sales(scan_csv(spark, input_path, SALES_CSV_COLUMNS))
    compacted_df = overwrite_parquet(cleaned_df, folder, partition_by=["Year"])
    file_stats_df = compacted_df.groupBy(
        F.col("Year").alias("year"),
        "file_path",
        F.col("_metadata.file_path").alias("stored_path"),
    ).agg(F.count("*").alias("rows"), F.sum("Global_Sales").alias("sales"))
    return file_stats_df.groupBy("year").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("file_path").alias("source_files"),
        F.sum("sales").alias("total_global_sales"),
        F.count_distinct("stored_path").alias("stored_files"),
    )
