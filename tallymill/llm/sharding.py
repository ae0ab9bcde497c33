"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Documents are ordered by group, and a group is never split across shards. A capacity is feasible if
greedily filling the shards in order fits all the data, and a binary search finds the smallest such
capacity. All row-level work uses DataFrame functions. The search itself reads only a few pages of
the materialized group boundaries per shard, regardless of corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import null_to_empty, row_key, row_struct
from tallymill.llm.ranges import (
    find_interval_index,
    long_array,
    materialize_with_row_id,
    integer_divide,
    with_exclusive_prefix_sums,
)
from tallymill.scratch import materialize

RECORD_HEADER_BYTES = 8
_GROUPS_PER_PAGE = 256


def assign_shards(
    docs: DataFrame, num_shards: int, group: Column | None = None
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a consecutive ``slot`` in it, both zero-based.

    A document's ``size`` is its UTF-8 byte length plus a record header. Rows with the same
    ``group`` are co-located and ordered by id, and shards follow group order. The default group is
    the SHA-256 of the text, so identical texts and duplicate rows share a shard; null text is
    treated as empty. A group that exceeds the capacity gets its own shard, and the others are still
    balanced. Shards are empty only if there are too few groups. Empty input returns no rows.

    The other output columns are ``row_key``, ``doc_id`` and ``text_crc32``.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    records = docs.select(
        row_struct().alias("row"),
        "doc_id",
        (F.unhex(F.sha2(null_to_empty(), 256)) if group is None else group).alias(
            "group"
        ),
        (F.octet_length(null_to_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(null_to_empty()).alias("text_crc32"),
    )
    records = materialize_with_row_id(
        records.withColumn("row_key", row_key(F.col("row"))).drop("row"), "number"
    )
    order = ["group", F.asc_nulls_last("doc_id"), "row_key", "number"]
    with_offsets = materialize(
        with_exclusive_prefix_sums(
            records, order, {"start": F.col("size"), "position": F.lit(1)}
        )
    )
    shard_offsets = _find_shard_offsets(with_offsets, num_shards)

    # Sizes are positive, so exactly one row starts at each shard boundary.
    first_rows = (
        with_offsets.filter(F.col("start").isin(shard_offsets))
        .select("position")
        .collect()
    )
    first_positions = long_array(sorted(row.position for row in first_rows))
    sharded = with_offsets.withColumn(
        "shard", find_interval_index(F.col("start"), shard_offsets)
    )
    slot = (F.col("position") - F.get(first_positions, "shard")).alias("slot")
    return sharded.select("row_key", "doc_id", "size", "text_crc32", "shard", slot)


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write each document and its slot to ``<output_dir>/shard=<n>``.

    ``output_dir`` must not exist yet. Rows are range-partitioned by shard and slot, so a shard of
    any size is written in parallel, and its file names sort in slot order.
    """
    doc_structs = docs.select(row_struct().alias("document"))
    deduplicated = doc_structs.withColumn(
        "row_key", row_key(F.col("document"))
    ).dropDuplicates(["row_key"])
    sharded = assignment.join(deduplicated, "row_key").select(
        "shard", "slot", "document"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


class _GroupSpanIndex:
    """A materialized index of group ``start`` and ``end`` offsets, paged by fixed-size byte range.

    Groups are sorted by page so that reads can skip most of the table. The few groups that span
    multiple pages are stored under page -1.
    """

    def __init__(self, table: DataFrame, page_bytes: int):
        first_page, last_page = (
            integer_divide(offset, page_bytes) for offset in ("start", F.col("end") - 1)
        )
        page = F.when(first_page == last_page, first_page).otherwise(-1)
        paged = table.withColumns(
            {"first": first_page, "last": last_page, "page": page}
        )
        self.table = materialize(paged.orderBy("page", "start"))
        self._page_bytes = page_bytes
        self._pages: set[int] = set()
        self._spans: list[tuple[int, int]] = []

    def around(self, offset: int) -> tuple[int, int] | None:
        """Return the span of the group containing ``offset``, or None if its page isn't loaded."""
        if offset // self._page_bytes not in self._pages:
            return None
        return self._spans[
            bisect_right(self._spans, offset, key=lambda span: span[0]) - 1
        ]

    def load(self, offsets: Iterable[int]) -> None:
        """Replace the loaded pages with those containing the given byte offsets."""
        self._pages = {offset // self._page_bytes for offset in offsets}
        pages = sorted(self._pages)
        overlaps = F.exists(
            long_array(pages), lambda p: p.between(F.col("first"), F.col("last"))
        )
        matching_spans = self.table.filter(F.col("page").isin(-1, *pages) & overlaps)
        self._spans = sorted(
            map(tuple, matching_spans.select("start", "end").collect())
        )


def _find_shard_offsets(records: DataFrame, num_shards: int) -> list[int]:
    """Return the starting byte offset of each shard."""
    end = F.max(F.col("start") + F.col("size")).alias("end")
    total, approx_groups = records.agg(
        end, F.approx_count_distinct(F.xxhash64("group"))
    ).first()
    if total is None:
        return [0]
    group_spans = (
        records.groupBy("group").agg(F.min("start").alias("start"), end).drop("group")
    )
    index = _GroupSpanIndex(
        group_spans, page_bytes=total // approx_groups * _GROUPS_PER_PAGE
    )

    size = (F.col("end") - F.col("start")).alias("size")
    top_sizes = [
        row.size
        for row in index.table.select(size).orderBy(F.desc("size")).take(num_shards)
    ]
    num_shards = len(top_sizes)
    capacities = range(
        (total - sum(top_sizes)) // num_shards, total // num_shards + top_sizes[0] + 1
    )
    first_feasible = bisect_left(
        capacities,
        True,
        key=lambda c: bool(_fill_shards_greedily(index, total, num_shards, c)),
    )
    starts = _fill_shards_greedily(index, total, num_shards, capacities[first_feasible])

    # Move boundaries earlier where the greedy fill would leave a later shard empty.
    max_starts = [
        row.start for row in index.table.orderBy(F.desc("start")).take(num_shards)
    ][::-1]
    return [*map(min, starts, max_starts), *max_starts[len(starts) :]]


def _fill_shards_greedily(
    index: _GroupSpanIndex, total: int, num_shards: int, capacity: int
) -> list[int] | None:
    """Fill shards greedily and return their start offsets, or None if the data doesn't fit.

    On a page miss, the pass assumes a group boundary at that offset and continues, then reruns with
    the pages it accessed loaded. Each rerun is exact for at least one more shard, and usually all.
    """
    while True:
        boundaries = [0]
        accessed_offsets = []
        is_exact = True
        while boundaries[-1] < total and len(boundaries) <= num_shards:
            limit = boundaries[-1] + capacity
            if limit >= total:
                boundaries.append(total)
                continue
            accessed_offsets.append(limit)
            span = index.around(limit)
            is_exact = is_exact and span is not None
            start, end = span or (limit, limit + 1)
            boundaries.append(start if start > boundaries[-1] else end)
        if is_exact:
            return boundaries[:-1] if boundaries[-1] == total else None
        index.load(accessed_offsets)
