"""Scratch space on storage shared by all executors.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
This module never deletes them, so configure a retention policy on that directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill import storage


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a folder under the shared folder that no other run uses."""
    return storage.join(get_checkpoint_dir(spark), f"{prefix}_{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet and read it back.

    This truncates the lineage like a checkpoint. It also gives the optimizer accurate size
    statistics, so a downstream join broadcasts the result only if it is small.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "step"))


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the stored size in bytes."""
    path = new_scratch_path(df.sparkSession, "step")
    return _write_and_reload(df, path), storage.size_in_bytes(df.sparkSession, path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
