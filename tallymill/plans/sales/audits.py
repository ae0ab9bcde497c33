"""Audits for sales data quality issues that the declared checks do not cover."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import is_finite, lenient_float, lenient_int
from tallymill.operators.cleaning import prevent_filter_pushdown
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import BIGINT_BANDS, magnitude_bands, running_totals
from tallymill.plans.sales.models import SALES_COLUMNS, REGIONAL_SALES_COLUMNS

# Maximum combined error from rounding five sales values to two decimal places.
ROUNDING_TOLERANCE = 0.025


def count_cast_failures(raw: DataFrame) -> DataFrame:
    """Count values that lenient casts silently convert to null, by column and raw value.

    ``kept_rows`` counts the failures in rows that pass cleaning and therefore affect the summaries.
    """
    year = lenient_int("year")
    casts = {
        "year": year,
        **{column: lenient_float(column) for column in SALES_COLUMNS},
    }
    failures = [
        F.when(cast.isNull(), F.col(name)).alias(name) for name, cast in casts.items()
    ]
    is_valid = F.isnotnull("name") & F.isnotnull("platform") & year.isNotNull()
    return (
        raw.select(is_valid.alias("is_kept"), *failures)
        .unpivot("is_kept", list(casts), "column_name", "raw_value")
        .filter(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"), F.count_if("is_kept").alias("kept_rows"))
    )


def find_regional_mismatches(
    staged: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return rows with a finite ``gap`` above ``tolerance`` between regional and global sales."""
    regional_sales = reduce(add, map(F.col, REGIONAL_SALES_COLUMNS))
    gaps = prevent_filter_pushdown(staged, SALES_COLUMNS).select(
        "rank",
        "name",
        "platform",
        "year",
        "global_sales",
        regional_sales.alias("regional_sales"),
        (F.col("global_sales") - regional_sales).alias("gap"),
    )
    # The gap is finite if and only if all five sales values are finite.
    return gaps.filter((F.abs("gap") > tolerance) & is_finite("gap"))


def compute_rank_displacement(staged: DataFrame) -> DataFrame:
    """Measure how far each row's source rank is from its rank by global sales.

    ``stated_place`` is the row's position by source rank. ``first_place`` and ``last_place`` bound
    its position by sales, with tied rows sharing a range. ``displacement`` is the distance to that
    range. Positions are computed from counts of distinct values to avoid a global sort.
    """
    valid_df = staged.filter(F.isnotnull("rank") & is_finite("global_sales")).select(
        "rank", "name", "platform", "global_sales"
    )
    count = F.col("count")
    count_below = F.col("count_below")
    total_count = F.col("count_overall")

    ranks = running_totals(
        valid_df.groupBy("rank").count(), [], "rank", ["count"], BIGINT_BANDS
    )
    rank_positions = ranks.select(
        "rank", count, (count_below + 1).alias("stated_place")
    )

    sales = running_totals(
        valid_df.groupBy("global_sales").count(),
        [],
        "global_sales",
        ["count"],
        [magnitude_bands],
    )
    sales_positions = sales.select(
        "global_sales",
        count,
        (total_count - count_below - count + 1).alias("first_place"),
        (total_count - count_below).alias("last_place"),
    )

    ranked = LookupTable(rank_positions, ["rank"], "count").attach(valid_df)
    ranked = LookupTable(sales_positions, ["global_sales"], "count").attach(ranked)
    overranked_by = F.col("first_place") - F.col("stated_place")
    underranked_by = F.col("stated_place") - F.col("last_place")
    return ranked.withColumn(
        "displacement", F.greatest(overranked_by, underranked_by, F.lit(0))
    )
