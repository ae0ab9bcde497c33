"""Deduplication to one row per key.

These operators use aggregations instead of windows to handle skew. Partial aggregation reduces
each task's input to one row per key, so even a hot key sends its reducer only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the greatest ``order`` values for each key.

    Named ``aggregates`` are computed over all rows for the key and added as columns, replacing any
    existing column of the same name.
    """
    return _select_row_per_key(F.max, df, keys, order, aggregates)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but return the row with the smallest ``order`` values."""
    return _select_row_per_key(F.min, df, keys, order, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    # Grouping normalizes -0.0 to 0.0, so take floating-point keys from the selected row instead.
    dtypes = dict(df.dtypes)
    exact_keys = [key for key in keys if dtypes[key] not in ("float", "double")]
    other_cols = [
        name for name in df.columns if name not in {*exact_keys, *order, *aggregates}
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return deduplicated.select(*exact_keys, "_row.*", *aggregates).select(*output_cols)
