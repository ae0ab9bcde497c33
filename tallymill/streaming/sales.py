"""Streaming jobs for sales data.

These jobs use no watermark: neither release year nor snapshot date indicates when a row will
arrive, and late rows must always be included. Each micro-batch is partially aggregated map-side
before it reaches the state store, so a hot key does not overload a state partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.records import get_latest_per_key
from tallymill.plans.sales.daily import (
    SALES_SNAPSHOT_SPEC,
    daily_violations,
    count_rows_by_rank,
    stage_snapshots,
)
from tallymill.plans.sales.models import clean_sales, stage_sales, yearly_summary
from tallymill.streaming.outputs import StreamingJob, append_rows, upsert_updates
from tallymill.streaming.settings import use_rocksdb_state_store


def start_cleaning(
    raw: DataFrame, root: str, interval: str | None = None
) -> StreamingJob:
    """Clean rows from incoming sales files and append them to ``<root>/cleaned``."""
    return append_rows(clean_sales(raw), root, "cleaned", interval)


def start_yearly_summary(
    raw: DataFrame, root: str, interval: str | None = None
) -> StreamingJob:
    """Maintain the yearly summary of a stream of raw sales rows in ``<root>/summary``."""
    summary = yearly_summary(stage_sales(clean_sales(raw)), ordered=False)
    return upsert_updates(summary, ["year"], root, "summary", interval)


def start_current_titles(
    snapshots: DataFrame, root: str, interval: str | None = None
) -> StreamingJob:
    """Upsert each title's latest snapshot row and ``times_seen`` count into ``<root>/titles``."""
    keys = SALES_SNAPSHOT_SPEC.keys
    order_by = [SALES_SNAPSHOT_SPEC.date, SALES_SNAPSHOT_SPEC.sequence]
    latest = get_latest_per_key(
        stage_snapshots(snapshots), keys, order_by, times_seen=F.count("*")
    )
    updates = latest.select(*dict.fromkeys([*keys, *latest.columns]))
    with use_rocksdb_state_store(snapshots.sparkSession):
        return upsert_updates(updates, keys, root, "titles", interval)


def start_daily_checks(
    snapshots: DataFrame, root: str, interval: str | None = None
) -> StreamingJob:
    """Upsert daily violations of the rank and global sales checks into ``<root>/violations``.

    Violations only accumulate as rows arrive, so they never need to be retracted.
    """
    violations = daily_violations(count_rows_by_rank(stage_snapshots(snapshots)))
    keys = ["snapshot_date", "check_name", "rank"]
    with use_rocksdb_state_store(snapshots.sparkSession):
        return upsert_updates(violations, keys, root, "violations", interval)
