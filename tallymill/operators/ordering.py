"""Running totals, ranks and exact quantiles for groups too large for one task.

A plain window sorts a whole group in one task. These operators take a histogram, with one row per
group and distinct value, and bucket the values into ordered *bands* of bounded width. Running
totals are computed within each band, then offset by the cumulative total of the preceding bands.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import null_safe_join

Banding = Callable[[Column], Column]


def integer_bands(bits: int) -> Banding:
    """Return a function that buckets integers into bands of ``2 ** bits`` consecutive values."""
    return lambda value: F.shiftright(value, bits)


def magnitude_bands(value: Column) -> Column:
    """Bucket finite numbers into 64 bands per power of two, or at most 181,000 floats per band."""
    unsigned_band = F.floor((F.log2(F.abs(value)) + 1075) * 64)
    return F.when(value == 0, 0).otherwise(
        F.signum(value).cast("bigint") * unsigned_band
    )


# These two levels reduce a 64-bit integer to 24 bits.
BIGINT_BANDS = (integer_bands(18), integer_bands(22))


def running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    measures: Sequence[str],
    bands: Sequence[Banding],
) -> DataFrame:
    """Add ``<measure>_below`` and ``<measure>_overall`` for each of ``measures``.

    The first sums the group's rows with a smaller ``value``; the second sums the whole group.
    ``histogram`` must have one row per ``keys`` and ``value``. Nulls sort first. Each function in
    ``bands`` maps the previous level to a coarser one and must preserve order.
    """
    if not bands:
        return _with_cumulative_sums(histogram, keys, value, measures)

    band_col = f"_band_{len(bands)}"
    banded = histogram.withColumn(band_col, bands[0](F.col(value)))
    total_cols = {measure: f"{band_col}_{measure}" for measure in measures}
    band_totals = banded.groupBy(*keys, band_col).agg(
        *[F.sum(measure).alias(name) for measure, name in total_cols.items()]
    )
    offsets = running_totals(
        band_totals, keys, band_col, list(total_cols.values()), bands[1:]
    )
    in_band = _with_cumulative_sums(banded, [*keys, band_col], value, measures)

    totals = []
    for measure, name in total_cols.items():
        below = F.col(f"{measure}_below") + F.col(f"{name}_below")
        totals.append(below.alias(f"{measure}_below"))
        totals.append(F.col(f"{name}_overall").alias(f"{measure}_overall"))
    return null_safe_join(in_band, offsets, [*keys, band_col]).select(
        *histogram.columns, *totals
    )


def value_at(position: Column, value: str, count_col: str) -> Column:
    """Aggregate :func:`running_totals` output to the value at a 1-based position."""
    return F.min(
        F.when(F.col(f"{count_col}_below") + F.col(count_col) >= position, F.col(value))
    )


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a count and round up, using integer arithmetic to keep large counts exact."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def _with_cumulative_sums(
    df: DataFrame, keys: Sequence[str], value: str, measures: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = {}
    for measure in measures:
        totals[f"{measure}_below"] = F.coalesce(
            F.sum(measure).over(preceding_rows), F.lit(0)
        )
        totals[f"{measure}_overall"] = F.sum(measure).over(all_rows)
    return df.withColumns(totals)
