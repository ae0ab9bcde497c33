"""Tests for row keys, range-partitioned prefix sums and batch slicing."""

import random
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    SLICE_BYTES,
    segment_sums,
    split_words,
    slice_text_batches,
)
from tallymill.llm.documents import (
    read_corpus_table,
    row_key,
    replicate_rows,
    row_struct,
)
from tallymill.llm.ranges import find_interval_index, with_exclusive_prefix_sums
from tallymill.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_read_corpus_table_casts_to_declared_schema(spark, tmp_path):
    columns = {
        "note": ["x"],
        "quality": [1],
        "doc_id": pa.array([7], pa.int32()),
        "toxic": [None],
    }
    pq.write_table(pa.table(columns), tmp_path / "labels.parquet")
    labels = read_corpus_table(spark, str(tmp_path), "labels")
    assert labels.dtypes == [("doc_id", "bigint"), ("quality", "int"), ("toxic", "int")]
    assert_same_rows(labels, [(7, 1, None)])


def test_prefix_sums_carry_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    groups = rng.choices([None, "a", "hot", "rare", "z"], [10, 5, 80, 1, 4], k=600)
    rows = [(group, index, rng.randrange(9)) for index, group in enumerate(groups)]
    expected, running_totals = [], Counter()
    for group, index, amount in rows:
        expected.append((group, index, amount, running_totals[group]))
        running_totals[group] += amount
    df = create_literal_df(spark, rows, "kind string, number int, amount int")
    actual = with_exclusive_prefix_sums(
        df, ["number"], {"before": F.col("amount")}, groups=["kind"]
    )
    assert_same_rows(actual, expected)
    assert (
        actual.filter("kind = 'hot'").select(F.spark_partition_id()).distinct().count()
        > 2
    )


def test_binary_search_finds_each_interval(spark):
    for starts in ([3], [0, 4], [1, 2, 5, 8], [-2, 0, 1, 3, 6, 7, 9]):
        actual = spark.range(-4, 12).select(
            "id", find_interval_index(F.col("id"), starts)
        )
        assert_same_rows(
            actual, [(n, max(bisect_right(starts, n) - 1, 0)) for n in range(-4, 12)]
        )


def test_replicate_rows_emits_requested_number_of_copies(spark):
    rows = [
        make_document(1, None),
        make_document(1, ""),
        make_document(1, ""),
        make_document(None, "many"),
        make_document(2, "none"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    num_copies = F.expr(
        "CASE text WHEN 'many' THEN 70000 WHEN 'none' THEN 0 ELSE 1 END"
    )
    copy_counts = docs.select(
        row_key(row_struct()).alias("row_key"), num_copies.alias("copies")
    )
    replicated = replicate_rows(docs, copy_counts)
    assert replicated.dtypes == docs.dtypes
    assert_same_rows(
        replicated.groupBy("text").count(), [(None, 1), ("", 2), ("many", 70_000)]
    )
    assert (
        max(n for _, n in replicated.groupBy(F.spark_partition_id()).count().collect())
        < 35_000
    )


def test_slicing_preserves_rows_and_bounds_slice_size():
    texts = ["a" * 300_000] * 9 + ["", "b" * 3 * SLICE_BYTES, "c"]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())}) for chunk in (texts, [])
    ]
    slices = [batch["text"].to_pylist() for batch in slice_text_batches(batches)]
    assert sum(slices, []) == texts
    assert all(sum(map(len, chunk[:-1])) <= SLICE_BYTES for chunk in slices)


def test_splits_words_on_ascii_whitespace_only():
    texts = pa.array(["skipped", "", " a\x0bb\u00a0c\x1cd ", "\n"])[1:]
    assert split_words(texts).to_pylist() == [[], ["a", "b\u00a0c\x1cd"], []]


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
