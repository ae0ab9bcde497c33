"""Tests for the duplicate index against reference SQL, including hash collisions and data skew."""

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tallymill.llm.exact_dedup import DuplicateIndex, build_duplicate_index
from tallymill.llm.queries import exact_duplicates
from tallymill.statements import load_statement
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    capture_physical_plans,
    generate_text,
)
from tests.support.compare import assert_same_rows


def expected_groups(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.execute(load_statement("exact_duplicates")).fetchall()


@pytest.fixture
def skewed_docs(spark):
    separators = [" ", "  ", "\t", " \r\n", "\x0b"]
    duplicates = [
        make_document(2000 - n, generate_text(0).replace(" ", separators[n % 5]))
        for n in range(600)
    ]
    return create_documents_df(
        spark,
        duplicates
        + [make_document(n, generate_text(n % 700 + 1)) for n in range(1000)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert_same_rows(exact_duplicates(spark, folder), expected_groups(docs))


@pytest.mark.parametrize("hash_bits", [2, 9])
def test_resolves_hash_collisions_by_byte_comparison(skewed_docs, hash_bits):
    index = build_duplicate_index(skewed_docs, hash_bits=hash_bits)
    assert index.table("entries").agg(F.max("link")).first()[0] > 2
    assert_same_rows(index.groups(), expected_groups(skewed_docs))
    assert index.distinct_documents().count() == 701


def test_splits_only_oversized_buckets_and_pages_duplicates(
    spark, skewed_docs, tmp_path
):
    build_duplicate_index(skewed_docs, str(tmp_path), task_bytes=64_000)
    index = DuplicateIndex(spark, str(tmp_path))
    directory = sorted(index.table("directory").collect())
    global_depth = max(slot.local_depth for slot in directory)
    assert [slot.slot for slot in directory] == list(range(2**global_depth))
    slots_per_bucket = Counter(slot.bucket for slot in directory)
    assert all(
        slots_per_bucket[slot.bucket] == 2 ** (global_depth - slot.local_depth)
        for slot in directory
    )
    assert len(set(slots_per_bucket.values())) > 2

    page_sizes = index.table("entries").groupBy("bucket", "page").count()
    assert page_sizes.agg(F.max("count")).first()[0] < 60
    assert_same_rows(index.groups(), expected_groups(skewed_docs))


def test_retained_documents_are_unchanged(odd_docs, no_docs):
    distinct_docs = build_duplicate_index(odd_docs).distinct_documents()
    assert distinct_docs.dtypes == odd_docs.dtypes
    assert all(map(odd_docs.collect().count, distinct_docs.collect()))
    expected = [(row[0],) for row in expected_groups(odd_docs) if row[3]]
    assert_same_rows(distinct_docs.select("doc_id"), expected)
    assert build_duplicate_index(no_docs).distinct_documents().collect() == []


def test_plans_avoid_extra_text_shuffle_and_python_workers(spark, sample_dir):
    plans = capture_physical_plans(
        spark, lambda: exact_duplicates(spark, sample_dir).collect()
    )
    assert plans and not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))
    (chaining_plan,) = [plan for plan in plans if "dense_rank" in plan]
    assert "hashpartitioning" not in chaining_plan
