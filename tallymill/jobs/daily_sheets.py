"""Daily sales snapshot jobs: full refresh, validated publish, upsert and SCD Type 2 history."""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.jobs.lake import Lake
from tallymill.jobs.sales import SALES, build_genre_stage
from tallymill.jobs.stages import Run, Stage
from tallymill.plans.sales.daily import (
    SALES_SNAPSHOT_SPEC,
    run_daily_checks,
    stage_snapshots,
)
from tallymill.plans.sales.models import STAGED_COLUMNS, clean_sales, stage_sales
from tallymill.sinks.folders import overwrite_parquet
from tallymill.sinks.versioned import VersionedTable
from tallymill.sources.tables import create_literal_df

HISTORY_KEYS = (*SALES_SNAPSHOT_SPEC.keys, "valid_from")


class _Checkpoint(NamedTuple):
    """Progress stored in a versioned table's label: a date and a row count or max record ID."""

    date: datetime.date
    lines: int

    @classmethod
    def of(cls, table: VersionedTable) -> _Checkpoint | None:
        date, _, lines = (table.label() or "").partition("_")
        return cls(datetime.date.fromisoformat(date), int(lines)) if date else None

    def __str__(self) -> str:
        return f"{self.date}_{self.lines}"


def get_daily_snapshot(snapshots: DataFrame, date: datetime.date) -> DataFrame:
    """Return the full raw snapshot for ``date``, including late-arriving rows."""
    return snapshots.filter(F.col("snapshot_date") == date).select(*STAGED_COLUMNS)


def refresh_from_snapshot(
    snapshots: DataFrame,
    lake: Lake,
    run_date: datetime.date | None = None,
    run: Run | None = None,
) -> DataFrame | None:
    """Overwrite every layer from the snapshot for ``run_date``, which defaults to the latest date.

    Missed dates are not backfilled. Nothing is overwritten if the snapshot does not exist. See
    :meth:`Feed.refresh` for the return value.
    """
    candidates = (
        snapshots.filter(F.col("snapshot_date") == run_date) if run_date else snapshots
    )
    date = candidates.agg(F.max("snapshot_date")).first()[0]
    if date is None:
        raise LookupError(f"There is no download for {run_date or 'any date'}.")
    cleaned_df = clean_sales(get_daily_snapshot(snapshots, date))
    upstream = [
        Stage(
            "cleaned", lake.cleaned, lambda: overwrite_parquet(cleaned_df, lake.cleaned)
        ),
        build_genre_stage(lake),
    ]
    return SALES.refresh(upstream, lake, run)


def validate_and_publish(snapshots: DataFrame, root: str) -> DataFrame:
    """Validate all daily snapshots, then publish the latest one that passes.

    Consumers read the :class:`VersionedTable` at ``<root>/published``. It is left unchanged if it
    already contains that snapshot or a newer one absent from ``snapshots``. The report, with one
    row per date, is written to ``<root>/report`` and returned.
    """
    spark = snapshots.sparkSession
    table = VersionedTable(spark, storage.join(root, "published"))
    published = _Checkpoint.of(table)
    checks_df = run_daily_checks(snapshots)
    results = checks_df.collect()

    # The row count detects late-arriving rows for a date that has already been published.
    candidates = [
        _Checkpoint(row.snapshot_date, row.staged_rows) for row in results if row.passed
    ]
    if published and all(row.snapshot_date != published.date for row in results):
        candidates.append(published)
    if candidates and (latest := max(candidates)) != published:
        table.replace(
            stage_sales(clean_sales(get_daily_snapshot(snapshots, latest.date))),
            str(latest),
        )

    def get_published_date(as_of: datetime.date) -> datetime.date | None:
        return max(
            (candidate.date for candidate in candidates if candidate.date <= as_of),
            default=None,
        )

    report_rows = [(*row, get_published_date(row.snapshot_date)) for row in results]
    report = create_literal_df(
        spark, report_rows, f"{checks_df.schema.toDDL()}, published_date date"
    )
    return overwrite_parquet(report.coalesce(1), storage.join(root, "report"))


def merge_batch(batch: DataFrame, root: str) -> DataFrame:
    """Upsert daily snapshot rows into the table of each title's latest values.

    A snapshot contains nearly every title, so the merge writes a full new table version. The
    previous version stays readable until the write completes. Returns the merged table.
    """
    table = VersionedTable(batch.sparkSession, root)
    current_df = table.read() if table.exists() else None
    table.replace(SALES_SNAPSHOT_SPEC.merge(current_df, stage_snapshots(batch)))
    return table.read()


def update_history(snapshots: DataFrame, root: str) -> DataFrame:
    """Update the SCD Type 2 history of every title from all ``snapshots``.

    The initial load processes all dates at once. Incremental runs add one date at a time and write
    only the versions it closes or opens. If a higher ``record_id`` indicates late-arriving rows for
    an already processed date, the history is first rolled back to before that date.
    Returns the full history.
    """
    table = VersionedTable(snapshots.sparkSession, root, HISTORY_KEYS)
    staged_df = stage_snapshots(snapshots)
    max_id_by_date = dict(
        snapshots.groupBy("snapshot_date").agg(F.max("record_id")).collect()
    )
    dates = sorted(max_id_by_date)

    def build_label(checkpoint_date: datetime.date) -> str:
        return str(_Checkpoint(checkpoint_date, max(max_id_by_date.values())))

    checkpoint = _Checkpoint.of(table)
    if checkpoint is None:
        table.replace(
            SALES_SNAPSHOT_SPEC.history(staged_df, dates),
            build_label(dates[-1]) if dates else "",
        )
        return table.read()

    last_date, last_id = checkpoint
    if replay_dates := [
        date for date in dates if date <= last_date and max_id_by_date[date] > last_id
    ]:
        last_date = replay_dates[0] - datetime.timedelta(days=1)
        table.replace(
            SALES_SNAPSHOT_SPEC.history_before(table.read(), replay_dates[0]),
            build_label(last_date),
        )
    for date in dates:
        if date > last_date:
            table.upsert(
                SALES_SNAPSHOT_SPEC.history_changes(table.read(), staged_df, date),
                build_label(date),
            )
    return table.read()
