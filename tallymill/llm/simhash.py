"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al.).

If two fingerprints differ in at most ``d`` bits and are split into ``d + 2`` blocks, at least two
blocks match exactly. Each fingerprint is therefore assigned to one bucket per pair of blocks, and
candidate pairs from a self-join on bucket are verified by Hamming distance. Oversized buckets are
first split the same way on the bits in which their members may still differ, which bounds the work
per fingerprint without missing any pairs.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import apply_text_udf
from tallymill.llm.documents import row_key, row_struct
from tallymill.llm.ranges import materialize_with_row_id
from tallymill.operators.components import connected_components
from tallymill.operators.joins import LookupTable
from tallymill.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of the full text as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle is space-joined and hashed with XXH64, including
    duplicates. A bit is set if it is set in more than half of the hashes. A text shorter than
    ``shingle_words`` forms a single shingle. Null text and text with no words return zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row (none for empty input) with ``row_key``, ``doc_id``,
    ``fingerprint``, ``component_id`` (the group's smallest id), ``group_size`` and ``kept``.
    Exactly one row per group is marked ``kept``, even among duplicate rows: one with the smallest
    id, nulls last. Empty texts have fingerprint zero and are matched like any other text.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    keyed = docs.select(row_struct().alias("row"), "doc_id", "text")
    keyed = keyed.select(row_key(F.col("row")).alias("row_key"), "doc_id", "text")
    hashed_docs = materialize_with_row_id(
        keyed.select("row_key", "doc_id", fingerprint), "number"
    )

    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", "number"
    )
    first_row = F.min(sort_key).alias("first")
    count = F.count("*")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(first_row, count.alias("rows"))
    )
    pairs = find_near_duplicate_pairs(
        fingerprints.select("fingerprint"), max_distance, bucket_size
    )
    components = connected_components(pairs).withColumnRenamed("node", "fingerprint")
    labeled = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    groups = labeled.groupBy("component").agg(
        F.min("first").alias("keeper"),
        F.sum("rows").alias("group_size"),
        count.alias("points"),
    )

    grouped = LookupTable(
        groups.filter("group_size > 1"), ["component"], "points"
    ).attach(labeled)
    duplicates = grouped.filter("group_size > 1").select(
        "fingerprint", "keeper", "group_size", "rows"
    )
    is_unique = F.col("group_size").isNull()
    return (
        LookupTable(duplicates, ["fingerprint"], "rows")
        .attach(hashed_docs)
        .select(
            "row_key",
            "doc_id",
            "fingerprint",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keeper.doc_id"))
            .alias("component_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("keeper.number") == F.col("number"))).alias("kept"),
        )
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return all pairs of the distinct ``fingerprints`` within Hamming distance ``max_distance``.

    Pairs from buckets with more than ``bucket_size`` members may appear more than once.
    """
    members = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), F.col("fingerprint").alias("free")
    )
    free_bits, pair_dfs = FINGERPRINT_BITS, []
    while True:
        block_bits = _block_bits(free_bits, max_distance)
        members = _assign_sub_buckets(members, block_bits, max_distance)
        free_bits = block_bits * max_distance
        can_split = _block_bits(free_bits, max_distance) * max_distance < free_bits
        if 2**free_bits <= bucket_size or not can_split:
            break
        sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
        oversized = sizes.filter(F.col("size") > bucket_size).withColumn(
            "is_crowded", F.lit(True)
        )
        oversized_lookup = LookupTable(oversized, ["bucket"], "size")
        if oversized_lookup.table.isEmpty():
            break
        flagged = oversized_lookup.attach(members)
        pair_dfs.append(
            _verify_candidate_pairs(
                flagged.filter("is_crowded IS NULL"), block_bits, max_distance
            )
        )
        members = materialize(
            flagged.filter("is_crowded").select("fingerprint", "bucket", "free")
        )
    return reduce(
        DataFrame.union,
        [*pair_dfs, _verify_candidate_pairs(members, block_bits, max_distance)],
    )


def _block_bits(free_bits: int, max_distance: int) -> int:
    return -(-free_bits // (max_distance + 2))


def _extract_block(bits: Column, index: int, block_bits: int) -> Column:
    if index * block_bits >= FINGERPRINT_BITS:
        return F.lit(0).cast("bigint")
    return F.shiftrightunsigned(bits, index * block_bits).bitwiseAND(
        (1 << block_bits) - 1
    )


def _assign_sub_buckets(
    members: DataFrame, block_bits: int, max_distance: int
) -> DataFrame:
    """Assign each member to one sub-bucket per combination of blocks that may differ (``free``).

    ``leading`` is the number of consecutive free blocks starting at block 0.
    """
    blocks = [
        _extract_block(F.col("free"), index, block_bits)
        for index in range(max_distance + 2)
    ]
    sub_buckets = []
    for combination_id, free_indices in enumerate(
        combinations(range(len(blocks)), max_distance)
    ):
        fixed = [
            block for index, block in enumerate(blocks) if index not in free_indices
        ]
        free = [
            F.shiftleft(blocks[index], i * block_bits)
            for i, index in enumerate(free_indices)
        ]
        sub_bucket = F.struct(
            F.xxhash64("bucket", F.lit(combination_id), *fixed).alias("bucket"),
            reduce(lambda a, b: a.bitwiseOR(b), free, F.lit(0).cast("bigint")).alias(
                "free"
            ),
            F.lit(sum(i == index for i, index in enumerate(free_indices))).alias(
                "leading"
            ),
        )
        sub_buckets.append(sub_bucket)
    return members.select("fingerprint", F.inline(F.array(*sub_buckets)))


def _verify_candidate_pairs(
    members: DataFrame, block_bits: int, max_distance: int
) -> DataFrame:
    """Self-join on bucket, keeping pairs within ``max_distance`` in their first shared bucket."""
    diff_bits = F.col("a.free").bitwiseXOR(F.col("b.free"))
    conditions = [
        F.col("a.bucket") == F.col("b.bucket"),
        F.col("a.leading") == F.col("b.leading"),
        F.col("a.fingerprint") < F.col("b.fingerprint"),
        F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
        <= max_distance,
        *[
            (F.col("a.leading") > i) | (_extract_block(diff_bits, i, block_bits) != 0)
            for i in range(max_distance)
        ],
    ]
    pairs = members.alias("a").join(members.alias("b").hint("merge"), conditions)
    return pairs.select(
        F.col("a.fingerprint").alias("one"), F.col("b.fingerprint").alias("other")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_matrix = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row_bits, text in zip(
        bit_matrix, texts.cast(pa.binary()).to_pylist(), strict=True
    ):
        words = text.lower().split()
        shingles = zip(
            *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(digests, "<u8")
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
        row_bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bit_matrix, axis=1).view("<i8").ravel())
