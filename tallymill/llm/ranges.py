"""Ranks, prefix sums and samples over a sort order, without forcing a group into one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.scratch import materialize


def materialize_with_row_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id and materialize the result so that ids are stable across reads."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))


def with_exclusive_prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry in ``values`` with its sum over the preceding rows of the same group.

    Rows are range-partitioned by the sort order and summed within each partition. Only the last
    group in a partition can continue into the next, so at most one row per partition is carried
    over. Ties land in the same partition, so ``order`` should be nearly unique. Sampling the range
    boundaries means ``df`` is read twice.
    """
    group_key = F.struct(*groups) if groups else F.struct(F.lit(0).alias("everything"))
    temp_cols = {name: f"_part_{name}" for name in values}
    partitioned = materialize(
        df.repartitionByRange(*groups, *order)
        .withColumns({"_range": F.spark_partition_id(), "_group": group_key})
        .withColumns({temp_cols[name]: value for name, value in values.items()})
    )

    sums = partitioned.groupBy("_range", "_group").agg(
        *[F.sum(c).alias(c) for c in temp_cols.values()]
    )
    last_groups = sums.groupBy("_range").agg(
        F.max(F.struct("_group", *temp_cols.values())).alias("last")
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_range")
    carryover = last_groups.select("_range", "last.*").select(
        F.lead("_range").over(Window.orderBy("_range")).alias("_range"),
        "_group",
        *[
            F.sum(col).over(cumulative_window).alias(f"{col}_carried")
            for col in temp_cols.values()
        ],
    )

    partition_window = Window.partitionBy("_range", "_group").orderBy(*order)
    preceding = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = [
        (
            F.zeroifnull(F.sum(col).over(preceding)) + F.zeroifnull(f"{col}_carried")
        ).alias(name)
        for name, col in temp_cols.items()
    ]
    joined = partitioned.join(F.broadcast(carryover), ["_range", "_group"], "left")
    return joined.select(*df.columns, *prefix_sums)


def with_rank(
    df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the zero-based row number within each group."""
    return with_exclusive_prefix_sums(df, order, {"rank": F.lit(1)}, groups)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers without an intermediate cast to double."""
    dividend = F.col(dividend) if isinstance(dividend, str) else dividend
    return F.call_function("div", dividend, F.lit(divisor))


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` from a single literal, regardless of the number of values."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def find_interval_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search ascending ``starts`` for the index of the last entry <= ``value``, else 0."""
    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    boundaries = long_array(starts)
    return F.aggregate(
        long_array(steps).cast("array<int>"),
        F.lit(0),
        lambda idx, step: idx
        + F.when(F.get(boundaries, idx + step) <= value, step).otherwise(0),
    )
