"""Readers for the Parquet input tables, using their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.schemas import INPUT_SCHEMAS
from tallymill.sources.patterns import create_file_stream_reader


def input_path(data_dir: str, table: str) -> str:
    """Return the path ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return storage.join(data_dir, f"{table}.parquet")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_input_at(spark, input_path(data_dir, table), table)


def read_input_at(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of the given input table."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def stream_input(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the given input table."""
    return (
        create_file_stream_reader(spark)
        .schema(INPUT_SCHEMAS[table])
        .options(**options)
        .parquet(path)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
