"""Partition skew detection and rebalancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SKEW = 1.5


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_skewed_partition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows that a shuffle by ``keys`` would send to a skewed partition.

    A partition is skewed if it exceeds ``MAX_SKEW`` times the mean row count. Counting takes one
    pass over the key columns and collects one count per partition, regardless of key cardinality.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(F.hash(*keys), num_partitions)
    row_counts = dict(df.groupBy(partition_id).count().collect())
    threshold = MAX_SKEW * sum(row_counts.values()) / num_partitions
    return partition_id.isin(
        [pid for pid, count in row_counts.items() if count > threshold]
    )


def rebalance(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Shuffle into evenly sized partitions, colocating equal ``keys`` unless a key is too large.

    Adaptive query execution (AQE) does this using runtime statistics. Without AQE the hint would be
    ignored, so fall back to range partitioning, which splits hot keys by source partition.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *keys)
    if not keys:
        return df.repartition(get_shuffle_partitions(spark))
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.repartitionByRange(*keys, "_origin").drop("_origin")
