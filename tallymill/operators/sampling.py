"""Exact stratified sampling without sorting entire strata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import ceil_div, running_totals

_BUCKET_BITS = 20


def row_position_hash(seed: int = 0) -> Column:
    """Return a deterministic, pseudorandom 64-bit hash for each row of a Parquet scan.

    The hash depends on the row's storage location, so duplicate rows are sampled independently.
    """
    location_cols = [
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    ]
    return F.xxhash64(F.lit(seed), *location_cols)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], rand_col: str, one_in: int
) -> DataFrame:
    """Sample the ``ceil(n / one_in)`` rows with the smallest ``rand_col`` from each n-row stratum.

    ``rand_col`` must hold uniform 64-bit integers. It is replaced by a ``weight`` column that sums
    to n per stratum. The first pass counts rows per bucket of random values and finds the cutoff
    bucket where each stratum reaches its quota. The second keeps all earlier buckets and takes the
    remaining rows from the cutoff bucket in order.
    """
    # The cutoff is near 1 / one_in of the range unless the stratum is tiny, so all values beyond
    # twice that can share one bucket. This keeps the first pass small.
    last_bucket = 2 * 2**_BUCKET_BITS // one_in
    bucket = F.least(
        F.shiftrightunsigned(rand_col, 64 - _BUCKET_BITS), F.lit(last_bucket)
    )
    bucketed = df.withColumn("_bucket", bucket)

    bucket_counts = bucketed.groupBy(*strata, "_bucket").count()
    count_below = F.col("count_below")
    stratum_size = F.col("count_overall")
    quota = ceil_div(stratum_size, one_in)
    cutoffs = (
        running_totals(bucket_counts, strata, "_bucket", ["count"], bands=[])
        .filter((count_below < quota) & (quota <= count_below + F.col("count")))
        .select(
            *strata,
            stratum_size,
            F.col("_bucket").alias("_cut"),
            (quota - count_below).alias("_wanted"),
            (stratum_size / quota).alias("weight"),
        )
    )

    bucket_window = Window.partitionBy(*strata, "_bucket").orderBy(rand_col)
    return (
        LookupTable(cutoffs, strata, "count_overall")
        .attach(bucketed)
        .filter(F.col("_bucket") <= F.col("_cut"))
        .withColumn("_turn", F.row_number().over(bucket_window))
        .filter(
            (F.col("_bucket") < F.col("_cut")) | (F.col("_turn") <= F.col("_wanted"))
        )
        .select(*[name for name in df.columns if name != rand_col], "weight")
    )
