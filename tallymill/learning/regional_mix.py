"""K-means clustering of releases by regional sales share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymill.functions.casts import finite_or_null
from tallymill.operators.cleaning import prevent_filter_pushdown
from tallymill.plans.sales.models import REGIONAL_SALES_COLUMNS, REGIONS
from tallymill.scratch import materialize

SHARE_COLUMNS = tuple(f"{region}_share" for region in REGIONS)

Centroid = Sequence[float]


def compute_regional_shares(staged_df: DataFrame) -> DataFrame:
    """Compute regional shares for releases with finite, non-negative sales and a positive total."""
    total_sales = reduce(add, map(F.col, REGIONAL_SALES_COLUMNS))
    is_valid = (F.least(*REGIONAL_SALES_COLUMNS) >= 0) & (
        finite_or_null(total_sales) > 0
    )
    valid_df = prevent_filter_pushdown(staged_df, REGIONAL_SALES_COLUMNS).filter(
        is_valid
    )
    shares = [
        (F.col(sales_col) / total_sales).alias(share_col)
        for sales_col, share_col in zip(
            REGIONAL_SALES_COLUMNS, SHARE_COLUMNS, strict=True
        )
    ]
    return valid_df.select("rank", "name", "platform", *shares)


def cluster_releases(staged_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Add a ``cluster_id`` from 0 to 3 to the output of :func:`compute_regional_shares`.

    Lloyd's algorithm is initialized with each release's top-selling region and can only improve on
    that assignment. It converges once the fraction of releases closer to another cluster's centroid
    is at most ``tolerance``. Each iteration is one aggregation over the distinct share vectors, and
    only the four centroids are collected to the driver.
    """
    releases_df = compute_regional_shares(staged_df)
    share_counts_df = materialize(releases_df.groupBy(*SHARE_COLUMNS).count())
    count = F.col("count")
    centroid = F.array(
        *[F.sum(F.col(share_col) * count) / F.sum(count) for share_col in SHARE_COLUMNS]
    )
    reassigned_count = F.sum(
        F.when(F.col("cluster") != F.col("previous"), count).otherwise(0)
    )
    agg_exprs = (
        centroid.alias("center"),
        F.sum(count).alias("size"),
        reassigned_count.alias("moved"),
    )

    def collect_cluster_stats(
        previous_cluster: Column, new_cluster: Column
    ) -> list[Row]:
        assigned_df = share_counts_df.withColumns(
            {"previous": previous_cluster, "cluster": new_cluster}
        )
        return sorted(assigned_df.groupBy("cluster").agg(*agg_exprs).collect())

    assignment = (
        F.array_position(F.array(*SHARE_COLUMNS), F.greatest(*SHARE_COLUMNS)) - 1
    )
    clusters = collect_cluster_stats(assignment, assignment)
    while clusters:
        centroids = {row.cluster: row.center for row in clusters}
        reseeded_centroids = _fill_empty_clusters(share_counts_df, centroids)
        new_assignment = _nearest_cluster(reseeded_centroids)
        clusters = collect_cluster_stats(assignment, new_assignment)
        has_converged = sum(c.moved for c in clusters) <= tolerance * sum(
            c.size for c in clusters
        )
        if has_converged and reseeded_centroids == centroids:
            break
        assignment = new_assignment
    return releases_df.withColumn("cluster_id", assignment.cast("int"))


def _fill_empty_clusters(
    share_counts_df: DataFrame, centroids: dict[int, Centroid]
) -> dict[int, Centroid]:
    """Reseed each empty cluster with the point farthest from its nearest centroid.

    A cluster stays empty if every point already coincides with a centroid.
    """
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(len(SHARE_COLUMNS))) - set(centroids)):
        distance = F.array_min(_squared_distances(centroids)).alias("distance")
        farthest_row = (
            share_counts_df.select(distance, *SHARE_COLUMNS)
            .orderBy(F.desc("distance"), *SHARE_COLUMNS)
            .first()
        )
        if farthest_row.distance > 1e-18:
            centroids[cluster_id] = farthest_row[1:]
    return centroids


def _squared_distances(centroids: dict[int, Centroid]) -> Column:
    """Return an array of squared distances to each centroid, with infinity for empty clusters."""

    def build_distance_sql(centroid: Centroid | None) -> str:
        if centroid is None:
            return "double('Infinity')"
        diffs = [
            f"({share_col} - {value!r}D)"
            for share_col, value in zip(SHARE_COLUMNS, centroid, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.array(
        *[
            F.expr(build_distance_sql(centroids.get(cluster_id)))
            for cluster_id in range(len(SHARE_COLUMNS))
        ]
    )


def _nearest_cluster(centroids: dict[int, Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)) - 1
