"""Grouped counts, sums and means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import as_column


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    *,
    count: str | None = None,
    sums: Mapping[str, str] | None = None,
    means: Mapping[str, str] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Aggregate to one row per combination of ``keys``, including null keys.

    ``count`` names the row count column. ``sums`` and ``means`` map output names to input columns;
    both ignore nulls and return null for all-null groups. Each task partially aggregates its rows
    before the single shuffle, so hot keys add no extra cost.
    """
    measures = [F.count("*").alias(count)] if count else []
    measures += [F.sum(column).alias(name) for name, column in (sums or {}).items()]
    measures += [F.avg(column).alias(name) for name, column in (means or {}).items()]
    summary = df.groupBy(*keys).agg(*measures)
    return summary.orderBy(*keys) if ordered else summary


def stable_max_by(value_col: str, weight: Column | str) -> Column:
    """Return ``value_col`` from the row with the greatest weight, breaking ties by smallest value.

    Rows with a null weight are skipped. Unlike ``max_by``, the result never depends on row order.
    """
    weight = as_column(weight)
    sort_key = F.struct((-weight).alias("_lightness"), value_col)
    return F.min(F.when(weight.isNotNull(), sort_key))[value_col]
