"""Clustering of strings at edit distance 1, without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.components import connected_components
from tallymill.operators.layout import get_shuffle_partitions
from tallymill.scratch import materialize


def cluster_spelling_variants(
    df: DataFrame, text_col: str, min_length: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``spelling_group`` ID shared by rows transitively connected by single edits.

    ``df`` must have one row per ``text_col`` value. Two rows are linked if their ``within`` columns
    match and their strings, both at least ``min_length`` code points long, differ by one inserted,
    deleted or substituted code point. IDs are only meaningful within the returned DataFrame.
    """
    # Materialize the generated IDs so they stay stable across task retries.
    nodes = materialize(df.withColumn("node", F.monotonically_increasing_id()))
    candidates = nodes.filter(F.length(text_col) >= min_length)
    components = connected_components(_build_typo_edges(candidates, text_col, within))
    return nodes.join(components, "node", "left").select(
        *df.columns, F.coalesce("component", "node").alias("spelling_group")
    )


def _build_typo_edges(
    nodes: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Build enough edges to connect all strings at edit distance 1.

    Each string yields itself, at position 0, and one deletion variant per code point. Variants
    that match at the same position indicate a substitution; a variant that matches a full string
    indicates an insertion. Each links to a single representative, so the edge count grows
    linearly, and the number of matches per position is bounded by the alphabet size.

    Variant strings are never built. A variant's 128-bit hash is the XOR of its (character,
    position) hashes, so prefix XORs yield all variants of a string in time linear in its length.
    """
    position = F.col("position")
    node_window = Window.partitionBy("node").orderBy(position)
    prefix_rows = node_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_rows = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_variant(seed: int) -> Column:
        unshifted, shifted = (
            F.xxhash64(F.lit(seed), "letter", position - n) for n in (0, 1)
        )
        prefix = F.bit_xor(unshifted).over(prefix_rows).bitwiseXOR(unshifted)
        suffix = (
            F.bit_xor(shifted)
            .over(all_rows)
            .bitwiseXOR(F.bit_xor(shifted).over(prefix_rows))
        )
        full_hash = F.bit_xor(unshifted).over(all_rows)
        return F.when(position == 0, full_hash).otherwise(prefix.bitwiseXOR(suffix))

    letters = F.posexplode(F.array_prepend(F.split(text_col, ""), "")).alias(
        "position", "letter"
    )
    variants = (
        nodes.repartition(get_shuffle_partitions(nodes.sparkSession), "node")
        .select(*within, "node", letters)
        .withColumns({"high": hash_variant(1), "low": hash_variant(2)})
    )

    by_hash = Window.partitionBy("high", "low", *within).orderBy(position)
    same_position = by_hash.rangeBetween(Window.currentRow, Window.currentRow)
    representative = F.coalesce(
        F.min(F.when(position == 0, F.col("node"))).over(by_hash),
        F.min("node").over(same_position),
    )
    return variants.select("node", representative.alias("representative"))
