"""Replay historical rows through a streaming job to rebuild its output or test a change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.streaming.outputs import StreamingJob

NUM_REPLAY_BATCHES = 2


def replay(
    df: DataFrame,
    arrival_col: Column,
    write_batch: Callable[[DataFrame], None],
    start_job: Callable[[], StreamingJob],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Replay ``df`` in batches of similar size and return the job's output.

    ``arrival_col`` is a non-null numeric column that orders the rows. After each batch is written,
    the job restarts from its checkpoint and processes all available data, as in a scheduled run.
    """
    for batch_df in split_by_arrival(df, arrival_col, num_batches):
        write_batch(batch_df)
        job = start_job()
        job.wait()
    return job.result()


def split_by_arrival(
    df: DataFrame, arrival_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` at approximate ``arrival_col`` quantiles. Each row is in exactly one batch."""
    if num_batches < 2:
        return [df]
    probabilities = [i / num_batches for i in range(1, num_batches)]
    batches = []
    for boundary in (
        df.agg(F.percentile_approx(arrival_col, probabilities, 100)).first()[0] or []
    ):
        batches.append(df.filter(arrival_col <= boundary))
        df = df.filter(arrival_col > boundary)
    return [*batches, df]
