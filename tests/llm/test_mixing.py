"""Test source mixing against iterative budget redistribution and brute-force subset sums."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import recipe
from tallymill.llm.mixing import allocate_budget, mix_sources
from tallymill.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    split_words,
)
from tests.support.compare import assert_same_rows


def expected_redistributed_targets(rows):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: 1 + index % 3 for index, source in enumerate(sources)
    }, set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(scale * weights[source], 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def get_totals_by_source(mix_df):
    sampled_size = F.sum(F.col("copies") * F.col("size"))
    totals = mix_df.groupBy("source").agg(F.max("target"), sampled_size).collect()
    return {row[0]: row[1] for row in totals}, {row[0]: row[2] for row in totals}


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(3)
    sources = ["hot", "B", "a", "é", "\U0001f600", "\uffff", None]
    doc_sources = rng.choices(sources, [60, 14, 1, 4, 8, 3, 10], k=1500)
    return [
        make_document(n, "w " * rng.randrange(40), source=source)
        for n, source in enumerate(doc_sources)
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_allocation_minimizes_budget_error(histogram, data):
    sizes, counts = map(np.array, zip(*sorted(histogram.items()), strict=True))
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    allocation = allocate_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ choice - budget) for choice in product(*map(range, counts + 1))
    )
    assert abs(sizes @ allocation - budget) == min_error
    assert ((0 <= allocation) & (allocation <= counts)).all()


def test_large_budget_is_met_exactly_with_uniform_sampling_rate():
    sizes = np.arange(3, 20_000, 7)
    counts = 10**11 // sizes
    budget = int(sizes @ counts) * 3 // 10
    allocation = allocate_budget(sizes, counts, budget)
    assert sizes @ allocation == budget
    assert allocation / counts == pytest.approx(0.3, abs=0.001)


def test_mix_meets_redistributed_targets(spark, uneven_rows):
    mix_df = recipe.build_source_mix(create_documents_df(spark, uneven_rows))
    targets, sampled_sizes = get_totals_by_source(mix_df)
    assert targets == pytest.approx(expected_redistributed_targets(uneven_rows))
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
    copy_ranges = (
        mix_df.groupBy("source").agg(F.min("copies"), F.max("copies")).collect()
    )
    assert all(
        max_copies - min_copies <= 1 for _, min_copies, max_copies in copy_ranges
    )
    assert max(max_copies for _, _, max_copies in copy_ranges) == 3


def test_sampling_depends_only_on_input_rows_and_seed(spark, uneven_rows, configure):
    docs_df = create_documents_df(spark, uneven_rows)
    weights_df = create_literal_df(
        spark, [("hot", 1.0), (None, 0.5)], "source string, weight double"
    )

    def collect_sample(df, seed):
        mix_df = mix_sources(df, weights_df, share=0.5, seed=seed).filter("copies > 0")
        return sorted(mix_df.select("doc_id", "copies", "source").collect())

    baseline = collect_sample(docs_df, 1)
    assert {row.source for row in baseline} == {"hot", None}
    assert baseline != collect_sample(docs_df, 2)
    configure("spark.sql.adaptive.enabled", "false")
    assert baseline == collect_sample(docs_df.repartition(5), 1)


def test_duplicate_rows_are_partially_sampled(spark):
    rows = [make_document(1, "two words", source="a")] * 300 + [
        make_document(2, "word", source="b")
    ] * 300
    assert get_totals_by_source(
        recipe.build_source_mix(create_documents_df(spark, rows))
    )[1] == {"a": 300, "b": 600}


def test_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    mix_df = recipe.build_source_mix(odd_docs)
    expected = [
        (row[0], len(split_words(row[1])), True) for row in make_edge_case_documents()
    ]
    assert_same_rows(
        mix_df.select("doc_id", "size", F.col("copies").between(0, 3)), expected
    )
    assert get_totals_by_source(mix_df)[0] == pytest.approx(
        expected_redistributed_targets(make_edge_case_documents())
    )
    assert recipe.build_source_mix(no_docs).collect() == []
    null_text_df = create_documents_df(spark, [make_document(1, None)])
    assert get_totals_by_source(recipe.build_source_mix(null_text_df)) == (
        {"web": 0},
        {"web": 0},
    )
