"""Parse CSV files stored as (``file_path``, ``content``) rows, using each file's own header."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import parse_csv_header, is_blank
from tallymill.operators.layout import rebalance
from tallymill.sources.csv_lines import parse_lines
from tallymill.sources.patterns import load_matching, source_file

# Captures the first non-blank line, skipping any byte order mark and leading blank lines.
_HEADER_LINE_PATTERN = r"\A\uFEFF?+(?:[^\S\n]*+\n)*+([^\n]*?)\r?(?:\n|\z)"


def read_csv_texts(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read the files matching each of ``patterns`` as one row per file, up to 2 GiB each."""
    file_dfs = [
        load_matching(
            spark, spark.read.format("text").option("wholetext", True), pattern
        )
        for pattern in patterns
    ]
    columns = source_file(), F.col("value").alias("content")
    return reduce(DataFrame.union, (df.select(*columns) for df in file_dfs))


def header_drift(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each file's header with ``columns``, ignoring ASCII case and surrounding spaces.

    ``status`` is ``same``, ``reordered``, ``different``, or ``empty`` for a file without a header.
    ``missing_columns`` and ``extra_columns`` list the differences.
    """
    expected = F.lit([name.lower() for name in columns])
    actual = F.col("names")
    status = (
        F.when(F.size(actual) == 0, "empty")
        .when(actual == expected, "same")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    return _with_header_names(files_df).select(
        "file_path",
        status.alias("status"),
        F.array_except(expected, actual).alias("missing_columns"),
        F.filter(actual, lambda name: ~F.array_contains(expected, name)).alias(
            "extra_columns"
        ),
    )


def parse_rows_by_header(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data line into ``file_path`` and string ``columns``, mapped by header name.

    Duplicate names use the first occurrence, missing columns are null and extra ones are dropped.
    Lines are rebalanced before parsing, so a large file does not cause a straggler task.
    """
    positions = F.array(
        *[F.array_position("names", name.lower()).cast("int") for name in columns]
    )
    body = F.get(F.split("content", _HEADER_LINE_PATTERN, 2), 1)
    body_lines = F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")
    lines_df = (
        _with_header_names(files_df)
        .select("file_path", "content", positions.alias("positions"))
        .select("file_path", "positions", F.explode(body_lines).alias("line"))
        .filter(~is_blank("line"))
    )
    indexes = {name: F.col("positions")[i] - 1 for i, name in enumerate(columns)}
    return parse_lines(rebalance(lines_df), "file_path", indexes)


def _with_header_names(files_df: DataFrame) -> DataFrame:
    empty_array = F.array().cast("array<string>")
    names = F.when(is_blank("header"), empty_array).otherwise(
        parse_csv_header("header")
    )
    with_header_df = files_df.withColumn(
        "header", F.regexp_extract("content", _HEADER_LINE_PATTERN, 1)
    )
    return with_header_df.withColumn("names", names)
