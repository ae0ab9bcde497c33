"""Staging and data quality checks for daily sales snapshots."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import finite_or_null
from tallymill.operators.snapshots import SnapshotSpec
from tallymill.plans.sales.models import SALES_COLUMNS, clean_sales, stage_sales

# Rank is excluded from change tracking because it shifts with the sales of other titles.
SALES_SNAPSHOT_SPEC = SnapshotSpec(
    keys=("name", "platform"),
    tracked=("year", "genre", "publisher", *SALES_COLUMNS),
    date="snapshot_date",
    sequence="record_id",
)


def stage_snapshots(raw: DataFrame) -> DataFrame:
    """Clean and stage daily snapshot rows, preserving ``snapshot_date`` and ``record_id``."""
    return stage_sales(clean_sales(raw), keep=["snapshot_date", "record_id"])


def audit_deliveries(raw: DataFrame) -> DataFrame:
    """Return a delivery ``status`` for every calendar day from the first snapshot to the last.

    A row is late if it was received after its snapshot date. A day is ``on_time``, ``partly_late``
    or ``late`` if none, some or all of its rows are late, and ``missed`` if it has no rows.
    """
    is_late = F.col("received_at").cast("date") > F.col("snapshot_date")
    stats = raw.groupBy("snapshot_date").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_late).alias("late_lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    epoch_day = F.unix_date("snapshot_date")
    calendar = (
        raw.agg(F.sequence(F.min(epoch_day), F.max(epoch_day)).alias("day_numbers"))
        .select(F.explode("day_numbers").alias("day_number"))
        .select(F.date_from_unix_date("day_number").alias("snapshot_date"))
    )
    status = (
        F.when(F.isnull("line_count"), "missed")
        .when(F.col("late_lines") == 0, "on_time")
        .when(F.col("late_lines") < F.col("line_count"), "partly_late")
        .otherwise("late")
    )
    all_dates = calendar.join(stats, "snapshot_date", "left")
    return all_dates.select(
        "snapshot_date", status.alias("status"), *stats.columns[1:]
    ).fillna(0)


def find_restatements(
    staged: DataFrame, dates: Sequence[datetime.date], tolerance: float = 0.005
) -> DataFrame:
    """Return years whose game count or total sales changed since the previous snapshot.

    Each snapshot's yearly totals are emitted twice: as current values for its own date and as
    previous values for the next. Years that are added or removed are thus compared against zero.
    """
    totals = staged.groupBy("snapshot_date", "year").agg(
        F.count("*").alias("games"),
        F.sum(finite_or_null("global_sales")).alias("sales"),
    )
    exploded = SALES_SNAPSHOT_SPEC.with_neighbors(totals, dates).select(
        "year",
        "games",
        "sales",
        F.posexplode(
            F.array(
                F.when(F.isnotnull("previous_date"), F.col("snapshot_date")),
                "next_date",
            )
        ).alias("age", "snapshot_date"),
    )

    def sum_at_lag(measure: str, lag: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("age") == lag, F.col(measure))), F.lit(0))

    comparison = (
        exploded.filter(F.isnotnull("snapshot_date"))
        .groupBy("snapshot_date", "year")
        .agg(
            sum_at_lag("games", 0).alias("num_games"),
            sum_at_lag("games", 1).alias("previous_num_games"),
            sum_at_lag("sales", 0).alias("total_global_sales"),
            sum_at_lag("sales", 1).alias("previous_global_sales"),
        )
    )
    count_changed = F.col("num_games") != F.col("previous_num_games")
    sales_changed = (
        F.abs(F.col("total_global_sales") - F.col("previous_global_sales")) > tolerance
    )
    return comparison.filter(count_changed | sales_changed)


def count_rows_by_rank(staged: DataFrame) -> DataFrame:
    """Count ``rows`` and ``null_global_sales`` per date and rank as input to the daily checks."""
    return staged.groupBy("snapshot_date", "rank").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("global_sales")).alias("null_global_sales"),
    )


def run_daily_checks(raw: DataFrame) -> DataFrame:
    """Return staged row and violation counts per date; ``passed`` means no violations."""
    row_count = F.col("rows")
    rank_counts = count_rows_by_rank(stage_snapshots(raw))
    totals = rank_counts.groupBy("snapshot_date").agg(
        F.sum(row_count).alias("staged_rows"),
        F.sum(F.when(F.isnull("rank"), row_count)).alias("null_ranks"),
        F.count_if(F.isnotnull("rank") & (row_count > 1)).alias("repeated_ranks"),
        F.sum("null_global_sales").alias("null_global_sales"),
    )
    violations = (
        F.col("null_ranks") + F.col("repeated_ranks") + F.col("null_global_sales")
    )
    all_dates = (
        raw.select("snapshot_date").distinct().join(totals, "snapshot_date", "left")
    )
    return all_dates.fillna(0).withColumn("passed", violations == 0)


def daily_violations(rank_counts: DataFrame) -> DataFrame:
    """Return each failed check and its number of violating rows, per date and rank."""
    row_count = F.col("rows")
    violation_counts = [
        F.when(F.isnotnull("rank") & (row_count > 1), row_count).alias("rank_unique"),
        F.when(F.isnull("rank"), row_count).alias("rank_not_null"),
        F.col("null_global_sales").alias("global_sales_not_null"),
    ]
    return (
        rank_counts.unpivot(
            ["snapshot_date", "rank"], violation_counts, "check_name", "row_count"
        )
        .filter(F.col("row_count") > 0)
        .select("snapshot_date", "check_name", "rank", "row_count")
    )
