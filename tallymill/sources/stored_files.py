"""Restore files from a table of (``file_path``, ``content``) rows to a file system."""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.scratch import new_scratch_path
from tallymill.sources.patterns import percent_decode


def filter_csv_files(files: DataFrame, directories: Sequence[str]) -> DataFrame:
    """Filter to files matching ``<directory>/*.csv``, excluding hidden and nested files."""
    dir_regex = "|".join(re.escape(directory) for directory in directories)
    return files.filter(
        F.col("file_path").rlike(rf"\A(?:{dir_regex})/[^/_.][^/]*\.csv\z")
    )


def restore_files(files: DataFrame, root: str) -> None:
    """Write each row's content to ``<root>/<file_path>`` from the executors.

    Each file is written to a hidden temporary path and then renamed, so readers and task retries
    never see a partial file. Characters that are invalid in Hadoop paths are percent-encoded;
    :func:`get_original_path` decodes them.
    """
    storage.make_folder(files.sparkSession, root)
    root_uri = _to_arrow_uri(files.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        ensure_dir = functools.cache(file_system.create_dir)
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["content"], strict=True
            ):
                parts = re.sub(
                    r"[%:\x00-\x1f]", lambda match: quote(match[0]), path
                ).split("/")
                if {"", ".", ".."}.intersection(parts):
                    raise ValueError(
                        f"{path!r} does not name a file under the target folder."
                    )
                parent_dir = "/".join([base_path, *parts[:-1]])
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                ensure_dir(parent_dir)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{parent_dir}/{parts[-1]}")
            yield batch.select(["file_path"])

    written_df = files.select("file_path", "content").mapInArrow(
        write_batches, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()


def restore_csv_folder(files: DataFrame, directory: str) -> str:
    """Restore a directory's CSV files to scratch space and return their glob pattern."""
    root = new_scratch_path(files.sparkSession, "files")
    storage.make_folder(files.sparkSession, storage.join(root, directory))
    restore_files(filter_csv_files(files, [directory]), root)
    return storage.join(root, directory, "*.csv")


def get_original_path(restored_path: Column, depth: int) -> Column:
    """Return the original ``file_path`` of a file restored ``depth`` levels below the root."""
    return percent_decode(F.substring_index(restored_path, "/", -depth))


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to a PyArrow-compatible URI."""
    hadoop_uri = storage.to_uri(spark, storage.resolve_path(spark, path))
    return re.sub(r"\As3[an]:", "s3:", quote(hadoop_uri, safe="%/:@"))
