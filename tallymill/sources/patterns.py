"""Helpers for loading files that match a glob pattern such as ``raw/*.csv``."""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymill import storage

Reader = DataFrameReader | DataStreamReader

_WILDCARD_PATTERN = re.compile(r"[*?\[\]{}\\]")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader without Spark's default one-week ``maxFileAge`` cutoff."""
    return spark.readStream.option("maxFileAge", "36500d")


def load_matching(spark: SparkSession, reader: Reader, pattern: str) -> DataFrame:
    """Load the non-hidden files matching ``pattern``, which may also be a file or directory path.

    If only the file name has wildcards, the directory is listed once instead of looking up every
    match. ``recursiveFileLookup`` disables partition discovery, which would treat a subdirectory
    such as ``day=1`` as a partition and hide its sibling files. The metadata filter prunes whole
    files without reading them.
    """
    directory, _, file_glob = pattern.rpartition("/")
    if (
        not directory
        or _WILDCARD_PATTERN.search(directory)
        or not _WILDCARD_PATTERN.search(file_glob)
    ):
        return reader.load(pattern)
    dir_path = urlsplit(storage.to_uri(spark, directory + "/")).path.rstrip("/")
    file_name = F.col("_metadata.file_name")
    is_direct_child = F.col("_metadata.file_path").endswith(
        F.concat(F.lit(f"{dir_path}/"), file_name)
    )
    df = reader.options(pathGlobFilter=file_glob, recursiveFileLookup=True).load(
        directory + "/"
    )
    return df.filter(is_direct_child & ~file_name.startswith("_"))


def source_file() -> Column:
    """Return each row's decoded source file path as ``file_path``."""
    return percent_decode(F.col("_metadata.file_path")).alias("file_path")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _WILDCARD_PATTERN.sub(r"\\\g<0>", path)


def percent_decode(column: Column) -> Column:
    """Decode the ``%XX`` escapes in a URI path, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B")))
    return F.when(column.contains("%"), decoded).otherwise(column)
