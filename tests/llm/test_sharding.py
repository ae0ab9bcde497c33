"""Test sharding against the optimal contiguous partitioning, found by dynamic programming."""

import random
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm import sharding
from tallymill.llm.queries import balanced_shards
from tallymill.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    capture_physical_plans,
)
from tests.support.compare import assert_same_rows


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = best = np.array([*accumulate(sizes, initial=0)])
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: n + 1], end - prefix_sums[: n + 1]).min()
            for n, end in enumerate(prefix_sums)
        ]
    return best[-1]


def group_by_shard(assignment_df):
    """Return each shard's rows in slot order, asserting contiguous shard and slot numbers."""
    shards = defaultdict(list)
    for row in assignment_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert list(shards) == list(range(len(shards)))
    return list(shards.values())


def get_shard_sizes(shards):
    return [sum(row.size for row in shard) for shard in shards]


@pytest.mark.parametrize(
    ("groups", "count"), [(1, 3), (5, 5), (25, 24), (300, 1), (300, 7), (900, 24)]
)
def test_minimizes_max_shard_size(spark, monkeypatch, groups, count):
    monkeypatch.setattr(sharding, "_GROUPS_PER_PAGE", 8)
    rng = random.Random(groups)
    lengths = [
        [int(rng.paretovariate(1.5) * 20) for _ in range(3)] for _ in range(groups)
    ]
    rows = [make_document(n, "x" * length) for n, length in enumerate(sum(lengths, []))]
    shards = group_by_shard(
        assign_shards(create_documents_df(spark, rows), count, F.expr("doc_id div 3"))
    )

    assert [row.doc_id for shard in shards for row in shard] == list(range(len(rows)))
    assert len(shards) == min(groups, count) and all(
        len(shard) % 3 == 0 for shard in shards
    )
    assert max(get_shard_sizes(shards)) == optimal_max_shard_size(
        [sum(g) + 24 for g in lengths], count
    )


def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark):
    rows = [make_document(n, "copy") for n in range(2000)] + [
        make_document(n, f"{n}") for n in range(2000, 2700)
    ]
    assignment_df = assign_shards(
        create_documents_df(spark, rows), 8, group=F.col("text")
    )
    assert get_shard_sizes(group_by_shard(assignment_df)) == [1200] * 7 + [24_000]


def test_edge_case_rows_are_sized_and_written_in_slot_order(
    odd_docs, no_docs, tmp_path
):
    assignment_df = assign_shards(odd_docs, 4)
    encoded = [(row[0], (row[1] or "").encode()) for row in make_edge_case_documents()]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows(assignment_df.select("doc_id", "size", "text_crc32"), expected)

    write_shards(odd_docs, assignment_df, str(tmp_path / "out"))
    for shard_id, shard in enumerate(group_by_shard(assignment_df)):
        files = sorted((tmp_path / "out" / f"shard={shard_id}").glob("*.parquet"))
        stored = [
            row["document"] for file in files for row in pq.read_table(file).to_pylist()
        ]
        actual = [
            (row["doc_id"], zlib.crc32((row["text"] or "").encode())) for row in stored
        ]
        assert actual == [(row.doc_id, row.text_crc32) for row in shard]
    assert assign_shards(no_docs, 4).collect() == []


def test_sample_shards_colocate_duplicate_texts_without_python_workers(
    spark, sample_dir
):
    results = []
    plans = capture_physical_plans(
        spark, lambda: results.append(balanced_shards(spark, sample_dir))
    )
    assert plans and not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))
    sizes = get_shard_sizes(group_by_shard(results[0]))
    assert len(sizes) == 24 and max(sizes) < 1.1 * np.mean(sizes)
    joined_df = results[0].join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    assert (
        joined_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .where("n > 1")
        .isEmpty()
    )
