"""Session configuration that overrides Spark's defaults for specific streaming workloads."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

FILES_PER_BATCH = 1000

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to RocksDB instead of the on-heap state store for queries started in this context."""
    return _use_default_conf(
        spark,
        {
            f"{_STATE_STORE}.providerClass": _ROCKSDB,
            f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        },
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to one file listing task per core, not per file, for batches run in this context."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return _use_default_conf(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


@contextmanager
def _use_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to config keys that are not already set, and unset those keys on exit."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
