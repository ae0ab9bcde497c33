"""Weighted source mixing that matches each source's budget as closely as whole documents allow.

Each source's target is split into full epochs and one partial epoch. For the partial epoch,
documents are counted by exact size, a bounded knapsack sets a quota for each size, and the quota is
sampled in seeded order. Only a source's histogram is gathered into one task, never its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import null_to_empty, row_key, row_struct
from tallymill.llm.ranges import (
    materialize_with_row_id,
    integer_divide,
    with_rank,
    with_exclusive_prefix_sums,
)
from tallymill.operators.joins import LookupTable, null_safe_join
from tallymill.scratch import materialize

_KNAPSACK_BUDGET = 1 << 17


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_rank(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weight = F.get(F.lit(list(weights)), (F.col("rank") % len(weights)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs``; ``replicate_rows`` then builds the mix.

    The budget is ``share`` of the total ``size`` (word count by default), split by the ``weight``
    of each ``source`` in ``weights``. Each source is capped at ``max_epochs``, and the excess is
    redistributed to the others by weight. Null is treated as a regular source, and sources without
    a weight get zero copies. Duplicate rows count as separate documents, and zero-size documents,
    such as null texts, appear only in full epochs. The same rows and seed produce the same mix.

    Returns one row per input row (none for empty input) with the columns ``row_key``, ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    """
    size = word_count() if size is None else F.zeroifnull(size).cast("bigint")
    sized_docs = docs.select(
        row_struct().alias("row"), "doc_id", "source", size.alias("size")
    )
    keyed = materialize_with_row_id(
        sized_docs.withColumn("row_key", row_key(F.col("row"))).drop("row"), "number"
    )
    histogram = materialize(
        keyed.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    targets = _compute_source_targets(histogram, weights, share, max_epochs)

    quotas = LookupTable(
        _compute_size_quotas(histogram, targets, seed), ["source", "size"], "documents"
    )
    seeded_order = [F.xxhash64(F.lit(seed), "row_key"), "row_key", "number"]
    ranked = quotas.attach(with_rank(keyed, seeded_order, groups=["source", "size"]))
    copies = F.col("epochs") + (F.col("rank") < F.col("quota")).cast("bigint")
    columns = ["row_key", "doc_id", "source", "size", "source_size", "target"]
    return ranked.select(*columns, copies.alias("copies"))


def allocate_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return per-size document quotas whose total size is closest to ``budget``.

    ``sizes`` must be ascending. The same fraction of ``counts`` is first allocated for every size,
    which preserves the source's length distribution. That pass reserves ``_KNAPSACK_BUDGET`` or
    twice the largest size, whichever is greater, and a knapsack solver fills the remainder.
    """
    reserved = max(_KNAPSACK_BUDGET, 2 * int(sizes[-1]))
    quotas = _allocate_proportionally(sizes, counts, max(budget - reserved, 0))
    return quotas + _solve_knapsack(
        sizes, counts - quotas, budget - int(quotas @ sizes), seed
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source's target is ``min(limit, level * weight)``.

    Sources saturate in order of ``limit / weight``. Assuming that exactly the sources before a
    given one are saturated yields a lower bound on the level; the largest bound is the level.
    """
    source_size = F.sum(F.col("size") * F.col("documents")).alias("source_size")
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        null_safe_join(
            histogram.groupBy("source").agg(source_size),
            source_weights,
            ["source"],
            "left",
        )
    )
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * max_epochs
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    prefix_sums = with_exclusive_prefix_sums(
        sources.filter(weight > 0),
        [F.try_divide(limit, weight), "source"],
        {"limits_before": limit, "weight_before": weight},
    )
    remaining_budget = F.lit(total_size) * share - F.col("limits_before")
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("weight_before"), weight)
    level = (
        prefix_sums.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source", "source_size", F.least(limit, weight * level).alias("target")
    )


def _compute_size_quotas(
    histogram: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add the number of full ``epochs`` and the per-size document ``quota`` for the partial epoch."""

    def add_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        counts = group["documents"].to_numpy()
        quotas = allocate_budget(sizes, counts, group["remaining"][0].as_py(), seed)
        return group.append_column("quota", pa.array(quotas))

    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets = targets.withColumns(
        {"epochs": integer_divide(budget, epoch_size), "remaining": budget % epoch_size}
    )
    joined = null_safe_join(histogram, budgets, ["source"])
    schema = f"{joined.schema.toDDL()}, quota bigint"
    return joined.groupBy("source").applyInArrow(add_quotas, schema).drop("remaining")


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Round each size's proportional quota down, carrying the remainder to the next smaller size."""
    quotas = np.zeros_like(counts)
    total_size = int(counts @ sizes)
    carry = 0
    for index in np.flatnonzero(sizes)[::-1]:
        size = int(sizes[index])
        count = int(counts[index])
        carry += count * size * budget
        quotas[index] = quota = min(count, carry // (size * total_size))
        carry -= quota * size * total_size
    return quotas


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-size quotas whose total is closest to ``budget``, preferring the lower on ties."""
    max_sum = budget + min(budget, int(sizes[-1]))
    bundles = []
    for index in np.flatnonzero(sizes):
        # Binary splitting: bundles of 1, 2, 4, ... documents can represent any available count.
        available = min(int(counts[index]), max_sum // int(sizes[index]))
        num_docs = 1
        while available:
            bundles.append((index, min(num_docs, available)))
            available = max(available - num_docs, 0)
            num_docs = num_docs * 2

    reachable = np.zeros(max_sum + 1, bool)
    backpointers = np.zeros(max_sum + 1, np.int32)
    reachable[0] = True
    for bundle_index in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        index, num_docs = bundles[bundle_index]
        bundle_size = num_docs * sizes[index]
        new_sums = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    quotas = np.zeros_like(counts)
    remaining = sums[np.abs(sums - budget).argmin()]
    while remaining:
        index, num_docs = bundles[backpointers[remaining]]
        quotas[index] += num_docs
        remaining -= num_docs * sizes[index]
    return quotas
