"""Tests that compare scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tallymill.llm.fingerprints import (
    as_hex,
    estimate_containment,
    estimate_corpus_containment,
    merge_sketches,
    estimate_jaccard,
    sketch,
)
from tallymill.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compare(spark, text_a, text_b, **options):
    pair_df = create_literal_df(spark, [(text_a, text_b)], "a string, b string")
    sketches = pair_df.select(
        [sketch(name, **options).alias(name) for name in pair_df.columns]
    )
    return sketches.select(
        estimate_containment("a", "b"), estimate_jaccard("a", "b"), "a", "b"
    ).first()


def create_sketches_df(spark, texts):
    docs = create_documents_df(
        spark, [make_document(*pair) for pair in enumerate(texts)]
    )
    return docs.select("doc_id", sketch().alias("sketch"))


def test_unscaled_sketches_give_exact_containment_and_jaccard(spark):
    text_a = f"{generate_text(1)} {generate_text(2)} {generate_text(1)}"
    text_b = f"{generate_text(2)} {generate_text(3, 200)}"
    a, b = shingles(text_a), shingles(text_b)
    expected = len(a & b) / len(a), len(a & b) / len(a | b)
    assert compare(spark, text_a, text_b, scale=1)[:2] == pytest.approx(expected)


def test_scaling_keeps_exactly_the_hashes_below_the_threshold(spark):
    text = generate_text(1, 4000)
    all_hashes = compare(spark, text, text, scale=1).a
    scaled_hashes = compare(spark, text, text, scale=8).a
    assert scaled_hashes == [
        value for value in sorted(set(all_hashes)) if value < 2**60
    ]
    assert len(scaled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.15)


def test_containment_detects_excerpt_in_long_document(spark):
    excerpt = generate_text(1, 1000)
    long_text = f"{generate_text(2, 100_000)} {excerpt} {generate_text(3, 50_000)}"
    containment, jaccard, *_ = compare(spark, excerpt, long_text)
    assert containment == 1 and jaccard < 0.01
    assert compare(spark, f"{excerpt} {generate_text(4, 1000)}", long_text)[
        0
    ] == pytest.approx(0.5, abs=0.1)


def test_handles_short_and_empty_texts(spark):
    assert compare(spark, "Two  WORDS", "two\nwords")[:2] == (1, 1)
    assert compare(spark, "two words", "words two")[:2] == (0, 0)
    assert compare(spark, None, " ") == (1, 1, [], [])
    assert compare(spark, "word", "")[:2] == (0, 0)


def test_estimates_document_containment_in_merged_corpus(spark):
    corpus_sketch = merge_sketches(
        create_sketches_df(
            spark,
            [generate_text(1, 2000), generate_text(2, 2000), generate_text(2, 2000)],
        )
    )
    texts = [
        generate_text(2, 2000),
        f"{generate_text(1, 2000)} {generate_text(3, 2000)}",
        generate_text(4, 2000),
        None,
    ]
    actual = dict(
        estimate_corpus_containment(
            create_sketches_df(spark, texts), corpus_sketch
        ).collect()
    )
    assert actual == {0: 1, 1: pytest.approx(0.5, abs=0.08), 2: 0, 3: None}


def test_sketch_is_independent_of_other_rows_in_partition(spark):
    texts = ["a", "a b c", "", generate_text(1), "a b c d e", "a"]
    expected = [create_sketches_df(spark, [text]).first().sketch for text in texts]
    assert [
        row.sketch
        for row in sorted(create_sketches_df(spark, texts).coalesce(1).collect())
    ] == expected


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    hashes = odd_docs.select("doc_id", sketch(scale=1).alias("hashes"))
    expected = [
        (row[0], 16 * len(shingles(row[1]))) for row in make_edge_case_documents()
    ]
    assert_same_rows(hashes.select("doc_id", F.length(as_hex("hashes"))), expected)
    empty_df = no_docs.withColumn("sketch", sketch())
    assert (
        estimate_corpus_containment(empty_df, merge_sketches(empty_df)).collect() == []
    )
