"""Column profiling and type inference."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import parse_timestamp
from tallymill.operators.cleaning import named
from tallymill.operators.summaries import stable_max_by

_MERGE_BRANCHES = 512
# Each type's bitmask includes all narrower types, so a column's type is the OR of its value masks.
_TYPE_BITS = {
    "int": 0b0001,
    "bigint": 0b0011,
    "double": 0b0111,
    "timestamp_ntz": 0b1000,
    "string": 0b1111,
}
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = (
    r"\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity)\s*\z"
)


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Infer each string column's narrowest type: int, bigint, double, timestamp_ntz or string.

    Returns ``position``, ``column_name``, ``inferred_type`` and the non-null ``value_count``.
    Columns with no non-null values default to string.
    """
    column_stats = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            _resolve_common_type(F.bit_or(_infer_type_bit(named(name)))).alias(
                "inferred_type"
            ),
            F.count(named(name)).alias("value_count"),
        )
        for position, name in enumerate(raw_df.columns, start=1)
    ]
    return raw_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts, the maximum length and the most frequent value of every column.

    Values are compared as strings. A blank is empty or contains only spaces. Ties for ``top_value``
    go to the smallest value. Columns are aggregated separately, which adds up to one scan of a
    columnar table and stops high-cardinality columns from degrading aggregation of the others.
    """
    value, count = F.col("value"), F.col("count")
    frequency = F.when(value.isNotNull(), count)
    measures = [
        F.zeroifnull(F.sum(count)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(value.isNull(), count))).alias("null_count"),
        F.zeroifnull(F.sum(F.when(F.trim(value) == "", count))).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        stable_max_by("value", frequency).alias("top_value"),
        F.zeroifnull(F.max(frequency)).alias("top_count"),
    ]
    profiles = [
        df.groupBy(named(name).alias("value"))
        .count()
        .withColumn("value", value.cast("string"))
        .agg(F.lit(name).alias("column_name"), *measures)
        for name in df.columns
    ]
    return reduce(DataFrame.unionByName, profiles)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return non-null values found in at least a ``support`` fraction of rows.

    Tasks build a fixed-size frequent-items sketch per column, so raw values are never shuffled.
    Sketches are merged in two stages, so no task receives them all. The error in ``approx_rows``
    is less than ``support / 4`` of the row count: every value that reaches ``support`` is
    returned, and none below ``support / 2``.
    """
    top_k = F.lit(math.ceil(2 / support))
    capacity = F.lit(math.ceil(32 / support))
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", named(name).cast("string"), capacity
        ).alias(name)
        for name in columns
    ]
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), capacity)
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        df.withColumn("_branch", F.pmod(F.spark_partition_id(), F.lit(_MERGE_BRANCHES)))
        .groupBy("_branch")
        .agg(F.count("*").alias("_rows"), *sketches)
        .unpivot("_rows", [named(name) for name in columns], "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            "rows",
            F.inline(top_items).alias("frequent_value", "approx_rows"),
        )
        .filter(F.isnotnull("frequent_value"))
        .filter(F.col("approx_rows") >= 0.75 * support * F.col("rows"))
        .drop("rows")
    )


def _infer_type_bit(value: Column) -> Column:
    """Return the ``_TYPE_BITS`` mask of the first matching type, or null for null input."""
    integer_bits = (
        F.when(value.try_cast("int").isNotNull(), _TYPE_BITS["int"])
        .when(value.try_cast("bigint").isNotNull(), _TYPE_BITS["bigint"])
        .otherwise(_TYPE_BITS["double"])
    )
    return (
        F.when(value.rlike(_INTEGER_PATTERN), integer_bits)
        .when(value.rlike(_NUMBER_PATTERN), _TYPE_BITS["double"])
        .when(parse_timestamp(value).isNotNull(), _TYPE_BITS["timestamp_ntz"])
        .when(value.isNotNull(), _TYPE_BITS["string"])
    )


def _resolve_common_type(bits: Column) -> Column:
    type_names = F.map_from_arrays(
        F.lit(list(_TYPE_BITS.values())), F.lit(list(_TYPE_BITS))
    )
    return F.coalesce(type_names[bits], F.lit("string"))
