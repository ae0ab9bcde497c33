"""Change detection, SCD Type 2 history and upserts for full daily snapshots of a keyed table."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.layout import in_skewed_partition
from tallymill.operators.records import get_latest_per_key
from tallymill.sources.tables import create_literal_df


@dataclass(frozen=True)
class SnapshotSpec:
    """Column roles for a table that holds one full snapshot per date.

    The non-null ``keys`` identify a record, and ``tracked`` columns are compared to detect changes;
    null equals null and NaN equals NaN. If a key is duplicated within a date, the row with the
    greatest ``sequence`` is kept. Deduplication runs first, so a window partitioned by key has at
    most one row per date.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    date: str
    sequence: str

    def dates(self, df: DataFrame) -> list[datetime.date]:
        """Return the distinct snapshot dates, oldest first."""
        return sorted(row[0] for row in df.select(self.date).distinct().collect())

    def with_neighbors(
        self, df: DataFrame, dates: Sequence[datetime.date]
    ) -> DataFrame:
        """Add each row's ``previous_date`` and ``next_date`` from ``dates``."""
        calendar = create_literal_df(
            df.sparkSession,
            list(zip(dates, [None, *dates], [*dates[1:], None], strict=False)),
            f"{self.date} date, previous_date date, next_date date",
        )
        # Safe to broadcast: the calendar has at most one row per day, regardless of snapshot size.
        return df.join(F.broadcast(calendar), self.date)

    def diff(self, df: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
        """Return keys ``added``, ``removed`` or ``changed`` on each of ``dates`` after the first.

        ``changed_columns`` lists the tracked columns that changed since ``previous_date``.
        """
        changed_cols = [
            F.when(~F.col(name).eqNullSafe(F.col("_before")[name]), name)
            for name in self.tracked
        ]
        timeline = self._timeline(df, dates).withColumn(
            "_differing", F.array_compact(F.array(*changed_cols))
        )

        def build_event(
            change_type: str, date_col: str, prev_col: str, columns: Column
        ) -> Column:
            return F.struct(
                F.col(date_col).alias(self.date),
                *self.keys,
                F.col(prev_col).alias("previous_date"),
                F.lit(change_type).alias("change_type"),
                columns.alias("changed_columns"),
            )

        no_columns = F.array().cast("array<string>")
        upsert_event = F.when(
            F.isnull("_before") & F.isnotnull("previous_date"),
            build_event("added", self.date, "previous_date", no_columns),
        ).when(
            F.isnotnull("_before") & (F.size("_differing") > 0),
            build_event("changed", self.date, "previous_date", F.col("_differing")),
        )
        delete_event = F.when(
            F.isnull("_after") & F.isnotnull("next_date"),
            build_event("removed", "next_date", self.date, no_columns),
        )
        return timeline.select(
            F.inline(F.array_compact(F.array(upsert_event, delete_event)))
        )

    def history(self, df: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
        """Build SCD Type 2 history: one row per key and run of consecutive, unchanged ``dates``.

        ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
        A key that is removed and later reappears starts a new version.
        """
        values = F.struct(*self.tracked)
        flagged = self._timeline(df, dates).withColumns(
            {
                "_opens": ~values.eqNullSafe(F.col("_before")),
                "_closes": ~values.eqNullSafe(F.col("_after")),
            }
        )
        window = Window.partitionBy(*self.keys).orderBy(self.date)
        valid_to = F.when(F.col("_closes"), F.col("next_date")).otherwise(
            F.lead("next_date").over(window)
        )
        version = F.count_if("_opens").over(window).cast("int")
        return (
            flagged.filter(F.col("_opens") | F.col("_closes"))
            .withColumns(
                {
                    "valid_from": F.col(self.date),
                    "valid_to": valid_to,
                    "version": version,
                }
            )
            .filter(F.col("_opens"))
            .select(*self.keys, "valid_from", "valid_to", "version", *self.tracked)
        )

    def history_changes(
        self, history: DataFrame, df: DataFrame, date: datetime.date
    ) -> DataFrame:
        """Return versions closed or opened by applying the ``date`` snapshot to earlier history."""
        values = F.struct(*self.tracked)
        latest_versions = get_latest_per_key(history, self.keys, ["valid_from"]).select(
            *self.keys,
            "valid_from",
            "version",
            F.when(F.isnull("valid_to"), values).alias("_open"),
        )
        snapshot = df.filter(F.col(self.date) == date)
        incoming = get_latest_per_key(
            snapshot.select(*self.keys, self.sequence, *self.tracked),
            self.keys,
            [self.sequence],
        ).select(*self.keys, values.alias("_today"))

        def build_version(
            start: Column, end: Column, version: Column, source_col: str
        ) -> Column:
            fields = [F.col(source_col)[name].alias(name) for name in self.tracked]
            scd_fields = (
                start.alias("valid_from"),
                end.alias("valid_to"),
                version.alias("version"),
            )
            return F.when(F.isnotnull(source_col), F.struct(*scd_fields, *fields))

        next_version = F.coalesce("version", F.lit(0)) + 1
        closed = build_version(
            F.col("valid_from"), F.lit(date), F.col("version"), "_open"
        )
        opened = build_version(
            F.lit(date), F.lit(None).cast("date"), next_version, "_today"
        )
        return (
            latest_versions.join(incoming, list(self.keys), "full")
            .filter(~F.col("_open").eqNullSafe(F.col("_today")))
            .select(*self.keys, F.inline(F.array_compact(F.array(closed, opened))))
        )

    def history_before(self, history: DataFrame, date: datetime.date) -> DataFrame:
        """Roll back ``history`` to its state before the ``date`` snapshot was applied."""
        prior_valid_to = F.when(F.col("valid_to") < date, F.col("valid_to"))
        return history.filter(F.col("valid_from") < date).withColumn(
            "valid_to", prior_valid_to
        )

    def merge(self, current: DataFrame | None, batch: DataFrame) -> DataFrame:
        """Upsert a batch into a table of each key's latest row, ``first_seen`` and ``last_seen``.

        The merge is idempotent and independent of batch order.
        """
        date = F.col(self.date)
        incoming = batch.withColumns({"first_seen": date, "last_seen": date}).drop(
            self.date
        )
        combined = incoming if current is None else current.unionByName(incoming)
        merged = get_latest_per_key(
            combined,
            self.keys,
            ["last_seen", self.sequence],
            first_seen=F.min("first_seen"),
        )
        return merged.select(*dict.fromkeys([*self.keys, *merged.columns]))

    def _by_key(self, df: DataFrame) -> DataFrame:
        """Repartition by key so that deduplication and per-key windows share one shuffle.

        This would send all duplicates of a hot key to one task, so rows in skewed partitions
        (usually none) are first deduplicated by key and date.
        """
        rows = df.select(*self.keys, self.date, self.sequence, *self.tracked)
        is_skewed = in_skewed_partition(rows, self.keys)
        deduped = get_latest_per_key(
            rows.filter(is_skewed), [*self.keys, self.date], [self.sequence]
        )
        return rows.filter(~is_skewed).unionByName(deduped).repartition(*self.keys)

    def _timeline(self, df: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
        """Return one row per key and date, with tracked values from the adjacent snapshots.

        ``_before`` and ``_after`` are null when the key is missing from that snapshot.
        """
        daily = get_latest_per_key(
            self._by_key(df), [*self.keys, self.date], [self.sequence]
        )
        window = Window.partitionBy(*self.keys).orderBy(self.date)
        values = F.struct(*self.tracked)
        in_previous_snapshot = F.lag(self.date).over(window) == F.col("previous_date")
        in_next_snapshot = F.lead(self.date).over(window) == F.col("next_date")
        return self.with_neighbors(daily, dates).withColumns(
            {
                "_before": F.when(in_previous_snapshot, F.lag(values).over(window)),
                "_after": F.when(in_next_snapshot, F.lead(values).over(window)),
            }
        )
