"""Fault-tolerant sinks for streaming jobs, which can be safely stopped at any point.

With ``interval=None``, a query processes all available files and then terminates, which suits
scheduled runs. With a trigger interval such as ``"1 minute"``, it runs until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill import storage
from tallymill.operators.joins import null_safe_join
from tallymill.operators.layout import get_shuffle_partitions
from tallymill.scratch import materialize
from tallymill.sinks.versioned import VersionedTable


@dataclass(frozen=True)
class StreamingJob:
    """A handle to a job's running queries. ``result()`` reads the output written so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        running = list(self.queries)
        try:
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. Restarting the job with the same root resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


def append_rows(
    df: DataFrame, root: str, name: str, interval: str | None
) -> StreamingJob:
    """Append a stream to the Parquet directory ``<root>/<name>`` with exactly-once semantics."""
    output_path = storage.join(root, name)
    query = _start_query(
        df.writeStream.format("parquet").option("path", output_path),
        root,
        name,
        interval,
    )
    return StreamingJob(
        [query], lambda: df.sparkSession.read.schema(df.schema).parquet(output_path)
    )


def accumulate_totals(
    df: DataFrame, keys: Sequence[str], root: str, name: str, interval: str | None
) -> StreamingJob:
    """Maintain per-key totals of all non-key columns in the versioned table ``<root>/<name>``.

    The table is the only state, so late rows are never dropped. Each micro-batch adds its sums to
    the affected keys. The batch ID is committed with the totals, so a retried batch is skipped.
    """
    table = VersionedTable(df.sparkSession, storage.join(root, name), keys)
    sum_exprs = [
        F.sum(column).alias(column) for column in df.columns if column not in keys
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (last_batch_id := table.label()) == str(batch_id):
            return
        totals = materialize(batch_df.groupBy(*keys).agg(*sum_exprs))
        if last_batch_id is not None:
            existing_totals = null_safe_join(
                table.read(), totals.select(*keys), keys, "left_semi"
            )
            totals = totals.unionByName(existing_totals).groupBy(*keys).agg(*sum_exprs)
        table.upsert(totals, str(batch_id))

    writer = df.writeStream.foreachBatch(upsert_batch)
    return StreamingJob([_start_query(writer, root, name, interval)], table.read)


def upsert_updates(
    updates: DataFrame, keys: Sequence[str], root: str, name: str, interval: str | None
) -> StreamingJob:
    """Upsert a streaming aggregation into the :class:`VersionedTable` at ``<root>/<name>``.

    Each micro-batch writes only the changed keys, with their full new values rather than
    increments, so retries are idempotent.
    """
    table = VersionedTable(updates.sparkSession, storage.join(root, name), keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, str(batch_id))

    writer = updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingJob([_start_query(writer, root, name, interval)], table.read)


def get_state_partition_count(spark: SparkSession, root: str, name: str) -> int:
    """Return the number of state partitions for an output, which is fixed by its first run."""
    checkpoint_path = storage.qualify_path(spark, _get_checkpoint_path(root, name))
    commits = storage.list_names(spark, storage.join(checkpoint_path, "commits"))
    if not any(file_name.isdigit() for file_name in commits):
        return get_shuffle_partitions(spark)
    return (
        spark.read.format("state-metadata").load(checkpoint_path).first().numPartitions
    )


def _get_checkpoint_path(root: str, name: str) -> str:
    return storage.join(root, "checkpoints", name)


def _start_query(
    writer: DataStreamWriter, root: str, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = _get_checkpoint_path(root, name)
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )
