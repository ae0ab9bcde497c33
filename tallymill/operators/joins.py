"""Null-safe equi-joins with handling for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallymill.operators.layout import get_shuffle_partitions
from tallymill.scratch import materialize_with_size

MAX_BROADCAST_BYTES = 8 << 20
ROWS_PER_TASK = 250_000
MAX_HOT_KEYS = 2_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of ``left`` whose key is not in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


class LookupTable:
    """A lookup table with one row per key, for joining to DataFrames with skewed keys.

    The table is materialized, and broadcast if its measured size is small enough. Otherwise both
    sides are shuffled and hot keys are salted: their lookup rows are replicated, and input rows get
    a salt based on their partition id. An unsalted key has at most ``rows_per_task`` rows, or at
    most ``1 / MAX_HOT_KEYS`` of all input rows.

    Key frequencies are computed from the DataFrame being joined. Pass a ``weight`` column of
    precomputed counts to skip that scan.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        *,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        materialized, size_bytes = materialize_with_size(table)
        self.table = materialized.drop(weight) if weight else materialized
        self.keys = list(keys)
        self._is_small = size_bytes <= max_broadcast_bytes
        self._rows_per_task = rows_per_task
        self._hot = (
            self._heaviest_keys(materialized, weight)
            if weight and not self._is_small
            else None
        )

    def attach(self, df: DataFrame, origin: DataFrame | None = None) -> DataFrame:
        """Left-join the lookup columns, except the weight, to ``df``. Unmatched rows get nulls.

        ``origin`` optionally holds the same rows before other joins, making keys cheaper to count.
        """
        if self._is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, "left")
        if (hot_keys := self._hot) is None:
            grouped = (df if origin is None else origin).groupBy(self.keys)
            hot_keys = self._heaviest_keys(
                grouped.agg(F.count("*").alias("_rows")), "_rows"
            )
        if not hot_keys:
            return null_safe_join(df, self.table, self.keys, "left")

        num_salts = min(
            hot_keys[0].weight // self._rows_per_task + 1,
            get_shuffle_partitions(df.sparkSession),
        )
        is_hot = F.xxhash64(*self.keys).isin([key.key_hash for key in hot_keys])
        replicas = F.when(is_hot, num_salts).otherwise(1)
        salted_df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), replicas))
        salted_table = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), replicas - 1))
        )
        # Spark's size estimate ignores the replicas, so force a sort-merge join over a broadcast.
        joined = null_safe_join(
            salted_df, salted_table.hint("merge"), [*self.keys, "_salt"], "left"
        )
        return joined.drop("_salt")

    def _heaviest_keys(self, table: DataFrame, weight: str) -> list[Row]:
        return (
            table.filter(F.col(weight) > self._rows_per_task)
            .select(
                F.xxhash64(*self.keys).alias("key_hash"), F.col(weight).alias("weight")
            )
            .orderBy(F.desc("weight"))
            .take(MAX_HOT_KEYS)
        )
