"""Read and write directories that each run overwrites: Parquet outputs and raw zone CSV.

Overwriting a directory is not atomic. Every write ends with a ``_SUCCESS`` marker, and the readers
here reject a directory without one, so partial output is never mistaken for complete output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.operators.cleaning import named
from tallymill.operators.layout import rebalance
from tallymill.sources.csv_files import scan_csv
from tallymill.sources.patterns import load_matching, escape_glob

# The escape character U+FDD0 is a noncharacter, which Unicode reserves for internal use.
_LINE_BREAK_ESCAPES = {"\ufdd0": "\ufdd0e", "\n": "\ufdd0n", "\r": "\ufdd0r"}


class IncompleteOutputError(RuntimeError):
    """Raised when an output directory is missing or the job writing it did not finish."""


def create_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Create a writer that forces ``_SUCCESS`` markers and static partition overwrite mode."""
    return (
        df.write.mode(mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .option("partitionOverwriteMode", "static")
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a ``_SUCCESS`` marker."""
    return storage.exists(spark, storage.join(path, "_SUCCESS"))


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise :class:`IncompleteOutputError` unless the last write to ``path`` finished."""
    if not is_complete(spark, path):
        raise IncompleteOutputError(f"{path} holds no finished output.")


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and read the result back.

    Partitioned output is first rebalanced by its partition columns, so each partition gets a few
    evenly sized files regardless of skew. The target file size is controlled by
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    output_df = rebalance(df, partition_by) if partition_by else df
    create_writer(output_df, "overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<path>/*.parquet`` from a completed write, using the schema stored in those files.

    Subdirectories and other files affect neither the rows nor the schema.
    """
    require_complete(spark, path)
    if (sample_file := storage.find_first_file(spark, path, ".parquet")) is None:
        raise IncompleteOutputError(f"{path} holds no Parquet file.")
    reader = spark.read.format("parquet").schema(
        spark.read.parquet(escape_glob(sample_file)).schema
    )
    return load_matching(spark, reader, storage.join(path, "*.parquet"))


def write_raw(df: DataFrame, path: str) -> str:
    """Overwrite the raw zone with ``df`` as CSV with headers and return the output file glob.

    Line breaks in values are escaped to keep each row on one line; :func:`read_raw` unescapes them.
    """

    def escape_line_breaks(name: str) -> Column:
        value = named(name)
        for char, escape_sequence in _LINE_BREAK_ESCAPES.items():
            value = F.replace(value, F.lit(char), F.lit(escape_sequence))
        return value

    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return _write_csv(
        df.withColumns({name: escape_line_breaks(name) for name in string_columns}),
        path,
    )


def read_raw(spark: SparkSession, pattern: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of :func:`write_raw` as string ``columns``."""

    def unescape_line_breaks(name: str) -> Column:
        value = named(name)
        for char, escape_sequence in reversed(_LINE_BREAK_ESCAPES.items()):
            value = F.replace(value, F.lit(escape_sequence), F.lit(char))
        return value.alias(name)

    return scan_csv(spark, pattern, columns).select(*map(unescape_line_breaks, columns))


def get_raw_glob(path: str) -> str:
    """Return the glob pattern for the files that :func:`write_raw` writes to ``path``."""
    return storage.join(path, "*.csv")


def write_raw_with_file_name(df: DataFrame, path: str) -> str:
    """Write parsed rows to the raw zone with ``file_name`` last, so positional readers ignore it.

    The file name is URL-encoded so that special characters cannot break the CSV line.
    """
    columns = [name for name in df.columns if name != "file_name"]
    return _write_csv(
        df.select(*columns, F.url_encode("file_name").alias("file_name")), path
    )


def read_raw_with_file_name(
    spark: SparkSession, pattern: str, columns: Sequence[str]
) -> DataFrame:
    """Read :func:`write_raw_with_file_name` output as ``file_name`` and string ``columns``."""
    file_name = F.coalesce(F.url_decode("file_name"), F.lit("")).alias("file_name")
    return scan_csv(spark, pattern, [*columns, "file_name"]).select(file_name, *columns)


def _write_csv(df: DataFrame, path: str) -> str:
    create_writer(df, "overwrite").csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return get_raw_glob(path)
