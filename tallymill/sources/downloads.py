"""Read downloads stored as rows of ``file_id``, ``file_name``, ``fetched_at`` and ``content``.

Retried or revised downloads share a file name. The *current* download for a name is the most
recently fetched readable one, with ties broken by the highest ``file_id``. Deduplication runs on
file metadata and is applied as a broadcast filter, so each download is decompressed by the task
that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import as_timestamp_ntz
from tallymill.operators.key_filters import (
    MAY_MATCH,
    mark_possible_matches,
    bloom_anti_join,
)
from tallymill.operators.layout import rebalance
from tallymill.scratch import materialize
from tallymill.sources.csv_lines import parse_lines
from tallymill.sources.packaging import (
    FileFormat,
    data_blocks,
    inspect_content,
    intact_blocks,
)
from tallymill.sources.patterns import load_matching

LINES_PER_TASK = 250_000
# CSV rarely compresses below this, so it bounds a file's line count before decompression.
_MIN_BYTES_PER_LINE = 8


def read_download_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files of up to 2 GiB each as downloads, using modification time as ``fetched_at``."""
    files_df = load_matching(spark, spark.read.format("binaryFile"), pattern)
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        as_timestamp_ntz("modificationTime").alias("fetched_at"),
        "content",
    )


def inspect_downloads(downloads_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Replace each download's content with ``byte_count`` and ``data_lines`` or a ``problem``."""

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                inspect_content(file_format, content.as_py())
                for content in batch["content"]
            ]
            yield (
                batch.drop_columns("content")
                .append_column(
                    "data_lines", pa.array([r[0] for r in results], pa.int64())
                )
                .append_column(
                    "problem", pa.array([r[1] for r in results], pa.string())
                )
            )

    byte_count = F.length("content").cast("bigint").alias("byte_count")
    return downloads_df.select(
        "file_id", "file_name", "fetched_at", byte_count, "content"
    ).mapInArrow(
        inspect_batches,
        "file_id bigint, file_name string, fetched_at timestamp_ntz, byte_count bigint, "
        "data_lines bigint, problem string",
    )


def audit_downloads(downloads_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Assign each download a ``status`` of ``current``, ``replaced`` or ``unreadable``."""
    inspected_df = materialize(inspect_downloads(downloads_df, file_format))
    current_ids_df = _get_current_file_ids(inspected_df).withColumn(
        "is_current", F.lit(True)
    )
    status = (
        F.when(F.col("is_current"), "current")
        .when(F.col("problem").isNull(), "replaced")
        .otherwise("unreadable")
    )
    return inspected_df.join(current_ids_df, "file_id", "left").select(
        "file_id",
        "file_name",
        "byte_count",
        status.alias("status"),
        "data_lines",
        "problem",
    )


def read_current_rows(
    downloads_df: DataFrame,
    file_format: FileFormat,
    inspected_df: DataFrame | None = None,
    *,
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """Read the data lines of the current downloads as ``file_name`` and string columns.

    Pass a materialized :func:`inspect_downloads` result as ``inspected_df`` if available. Otherwise
    only duplicate file names and large files are inspected up front, and the rest are validated
    during decompression. Each file must be decompressed by a single task, but if any file exceeds
    ``lines_per_task`` lines, the blocks are rebalanced before the much slower parsing step.
    """
    read_blocks = intact_blocks if inspected_df is None else data_blocks
    if inspected_df is None:
        duplicate_names_df = (
            downloads_df.groupBy("file_name")
            .count()
            .filter("count > 1")
            .select("file_name")
        )
        may_exceed_limit = F.length("content") > lines_per_task * _MIN_BYTES_PER_LINE
        to_inspect_df = mark_possible_matches(downloads_df, duplicate_names_df).filter(
            F.col(MAY_MATCH) | may_exceed_limit
        )
        inspected_df = materialize(inspect_downloads(to_inspect_df, file_format))

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["content"], strict=True
            ):
                for block in read_blocks(file_format, content.as_py()):
                    yield pa.record_batch({"file_name": [name], "block": [block]})

    excluded_ids_df = inspected_df.select("file_id").join(
        _get_current_file_ids(inspected_df), "file_id", "left_anti"
    )
    blocks_df = (
        bloom_anti_join(downloads_df, excluded_ids_df)
        .select("file_name", "content")
        .mapInArrow(decompress_batches, "file_name string, block string")
    )
    if not inspected_df.filter(F.col("data_lines") > lines_per_task).isEmpty():
        blocks_df = rebalance(blocks_df)
    lines_df = blocks_df.select(
        "file_name", F.explode(F.split("block", "\n")).alias("line")
    )
    return parse_lines(
        lines_df, "file_name", {name: i for i, name in enumerate(file_format.columns)}
    )


def _get_current_file_ids(inspected_df: DataFrame) -> DataFrame:
    latest_file_id = F.max(F.struct("fetched_at", "file_id"))["file_id"].alias(
        "file_id"
    )
    readable_df = inspected_df.filter(F.col("problem").isNull())
    return readable_df.groupBy("file_name").agg(latest_file_id).select("file_id")
