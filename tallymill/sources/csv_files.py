"""Read CSV files that match a glob pattern such as ``raw/*.csv``.

Files are read as text and parsed with the project's CSV dialect: one record per line, double quotes
with backslash escapes, nulls for empty or missing fields, extra fields dropped, and no trimming.
Blank lines are skipped, the first non-blank line is the header, and ``*.gz`` files are decompressed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import (
    split_csv_line,
    csv_value,
    parse_csv_header,
    is_blank,
)
from tallymill.operators.cleaning import cast_columns
from tallymill.operators.profiling import infer_types
from tallymill.sources.csv_lines import parse_lines
from tallymill.sources.patterns import (
    Reader,
    create_file_stream_reader,
    load_matching,
    source_file,
)


class MissingColumnsError(ValueError):
    """Raised when a required column is missing from every input file."""


def read_header(spark: SparkSession, pattern: str, sep: str = ",") -> list[str]:
    """Return one file's column names. Raise :class:`MissingColumnsError` if no header is found."""
    header = (
        _read_leading_lines(spark, pattern).select(_parse_header_fields(sep)).first()
    )
    if header is None:
        raise MissingColumnsError(f"No file at {pattern} has a header.")
    return header[0]


def read_csv(spark: SparkSession, pattern: str, sep: str = ",") -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from all values."""
    raw_df = scan_by_header(spark, pattern, sep)
    column_types = {
        row.column_name: row.inferred_type for row in infer_types(raw_df).collect()
    }
    return cast_columns(raw_df, column_types)


def scan_by_header(spark: SparkSession, pattern: str, sep: str = ",") -> DataFrame:
    """Read the header's columns as strings. The read fails if headers differ between files."""
    columns = read_header(spark, pattern, sep)
    error_message = F.concat(
        F.lit("This header does not conform to the others: "), "file_path"
    )
    header_assertion = F.assert_true(
        _parse_header_fields(sep) == F.lit(columns), error_message
    )
    is_data = F.when(F.col("is_header"), header_assertion.isNotNull()).otherwise(True)
    return parse_lines(
        scan_lines(spark, pattern).filter(is_data),
        None,
        _get_column_indexes(columns),
        sep,
    )


def scan_csv(spark: SparkSession, pattern: str, columns: Sequence[str]) -> DataFrame:
    """Read each data line as ``file_path`` and string ``columns``, mapped by position."""
    return parse_data_lines(scan_lines(spark, pattern), columns)


def stream_csv(
    spark: SparkSession, pattern: str, columns: Sequence[str], **options: str
) -> DataFrame:
    """Like :func:`scan_csv`, but return a streaming DataFrame."""
    lines_df = _read_text_lines(
        spark, create_file_stream_reader(spark).options(**options), pattern
    )
    return parse_data_lines(_mark_headers(lines_df), columns)


def scan_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each non-blank ``line`` with its ``file_path`` and an ``is_header`` flag."""
    return _mark_headers(_read_text_lines(spark, spark.read, pattern))


def parse_data_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the data lines from :func:`scan_lines` into ``file_path`` and string ``columns``."""
    return parse_lines(
        lines_df.filter("NOT is_header"), "file_path", _get_column_indexes(columns)
    )


def is_reordered_header(columns: Sequence[str]) -> Column:
    """Return whether a :func:`scan_lines` row is a header with any of ``columns`` misplaced."""
    expected = F.lit([name.lower() for name in columns])
    is_misplaced = F.transform(
        parse_csv_header("line"),
        lambda name, i: ~F.array_position(expected, name).isin(0, i + 1),
    )
    return F.col("is_header") & F.array_contains(is_misplaced, True)


def require_header_columns(
    spark: SparkSession,
    pattern: str,
    columns: Sequence[str],
    *,
    allow_empty: bool = False,
) -> None:
    """Raise :class:`MissingColumnsError` if any of ``columns`` is missing from every file's header.

    One header is usually enough, so the rest are scanned only if the first lacks a required column.
    Input with no header is treated as missing all columns, and passes only with ``allow_empty``.
    """
    required_columns = {name.lower() for name in columns}
    first_header = (
        _read_leading_lines(spark, pattern)
        .select(parse_csv_header("line").alias("names"))
        .first()
    )
    is_valid = (
        required_columns.issubset(first_header.names) if first_header else allow_empty
    )
    if is_valid:
        return
    found_columns = (
        scan_lines(spark, pattern)
        .filter("is_header")
        .select(F.explode(parse_csv_header("line")).alias("name"))
        .agg(F.collect_set(F.when(F.col("name").isin(required_columns), F.col("name"))))
        .first()[0]
    )
    if missing := [name for name in columns if name.lower() not in found_columns]:
        raise MissingColumnsError(
            f"No file at {pattern} has the columns {', '.join(missing)}."
        )


def _read_text_lines(spark: SparkSession, reader: Reader, pattern: str) -> DataFrame:
    """Read non-blank lines. ``opening`` is the path hash in a file's first split, otherwise 0."""
    text_df = load_matching(
        spark, reader.format("text").option("lineSep", "\n"), pattern
    )
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    path_hash = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    )
    return text_df.filter(~is_blank("value")).select(
        source_file(),
        F.make_valid_utf8(line).alias("line"),
        path_hash.otherwise(0).alias("opening"),
    )


def _read_leading_lines(spark: SparkSession, pattern: str) -> DataFrame:
    return _read_text_lines(spark, spark.read, pattern).filter("opening != 0")


def _mark_headers(lines_df: DataFrame) -> DataFrame:
    """Flag the first line of each file, relying on each task reading its files sequentially.

    No built-in function can access the previous row without a shuffle, so this uses an Arrow UDF.
    Only one integer per line is sent to Python; the text stays in the JVM.
    """

    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = np.zeros(1, np.int64)
        for batch in batches:
            path_hashes = np.concatenate([previous_hash, batch.to_numpy()])
            yield pa.array(
                (path_hashes[1:] != path_hashes[:-1]) & (path_hashes[1:] != 0)
            )
            previous_hash = path_hashes[-1:]

    # The UDF must see every line, so mark it nondeterministic to prevent filter pushdown.
    is_header = F.arrow_udf(is_first_line, "boolean").asNondeterministic()("opening")
    return lines_df.select("file_path", "line", is_header.alias("is_header"))


def _parse_header_fields(sep: str) -> Column:
    """Parse a line into column names. Empty fields default to ``_c<index>``."""
    return F.transform(
        split_csv_line("line", sep),
        lambda token, i: F.coalesce(csv_value(token), F.format_string("_c%d", i)),
    )


def _get_column_indexes(columns: Sequence[str]) -> dict[str, int]:
    if len({name.lower() for name in columns}) < len(columns):
        raise ValueError(
            f"The column names {', '.join(columns)} are not all different."
        )
    return {name: index for index, name in enumerate(columns)}
