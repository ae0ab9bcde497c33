"""Test language model scores against a sequential, byte-level PPM reference implementation."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallymill.llm.ppm import BOUNDARY, score_ngrams, score_documents
from tallymill.llm.queries import language_model_scores
from tallymill.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows

COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def count_ngrams(text, order):
    data = BOUNDARY * order + " ".join(split_words(text)).encode() + BOUNDARY
    return Counter(data[i : i + order + 1] for i in range(len(data) - order))


def log_probability(trie, ngram):
    excluded, escape_prob = set(), 1.0
    for start in range(len(ngram)):
        byte_counts = {
            byte: n for byte, n in trie[ngram[start:-1]].items() if byte not in excluded
        }
        total = 2 * sum(byte_counts.values())
        if ngram[-1] in byte_counts:
            return math.log10(escape_prob * (2 * byte_counts[ngram[-1]] - 1) / total)
        escape_prob *= len(byte_counts) / total if byte_counts else 1
        excluded |= byte_counts.keys()
    return math.log10(escape_prob / (256 - len(excluded)))


def update_trie(trie, ngram):
    """Count the last byte in each context, longest first, through the first that already has it."""
    for start in range(len(ngram)):
        trie[ngram[start:-1]][ngram[-1]] += 1
        if trie[ngram[start:-1]][ngram[-1]] > 1:
            break


def expected_scores(rows, is_training, order):
    trie, counts = defaultdict(Counter), Counter()
    for text in [row[1] for row in rows if is_training(row[0])]:
        counts.update([*split_words(text), None])
        for ngram in count_ngrams(text, order).elements():
            update_trie(trie, ngram)
    total = counts.total()
    for doc_id, text, *_ in rows:
        train_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        score = sum(
            n * log_probability(trie, ngram)
            for ngram, n in count_ngrams(text, order).items()
        )
        yield doc_id, len(train_counts), sum(
            map(bool, train_counts)
        ), total, base_score, score


@pytest.mark.parametrize(
    ("order", "max_broadcast"), [(0, 5), (2, 0), (4, 300), (5, 100), (6, 10**6)]
)
def test_scores_match_sequential_reference(spark, order, max_broadcast):
    texts = [
        generate_text(n, 80, "south" if n % 9 == 0 else "north") for n in range(40)
    ]
    texts += [
        "END end",
        "KaRi  MO\n",
        None,
        generate_text(1, 9, "east"),
        "kari\x00",
    ] * 2
    rows = [make_document(*pair) for pair in enumerate(texts)]
    scores_df = score_documents(
        create_documents_df(spark, rows),
        F.col("doc_id") % 2 == 1,
        order=order,
        max_broadcast=max_broadcast,
    )
    assert_same_rows(
        scores_df.select(COLUMNS), expected_scores(rows, lambda n: n % 2, order)
    )


def test_probabilities_sum_to_one_per_context(spark):
    counts = count_ngrams(generate_text(1, 400), 2)
    contexts = [int.from_bytes(context, "big") for context in (b"ka", b"?a", b"??")]
    terms = {context << 8 | byte: 0 for context in contexts for byte in range(256)}
    terms |= {int.from_bytes(ngram, "big"): count for ngram, count in counts.items()}
    ngrams_df = create_literal_df(
        spark, list(terms.items()), "term bigint, count bigint"
    )
    scores_df = score_ngrams(ngrams_df.withColumn("uses", F.lit(1)), 2)
    sums = dict(
        scores_df.groupBy(F.shiftright("term", 8))
        .agg(F.sum(10 ** F.col("score")))
        .collect()
    )
    assert [sums[context] for context in contexts] == pytest.approx([1, 1, 1])


def test_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    scores_df = score_documents(odd_docs, F.col("doc_id") < 5, order=4).select(COLUMNS)
    assert_same_rows(
        scores_df, expected_scores(make_edge_case_documents(), lambda n: n and n < 5, 4)
    )
    assert score_documents(no_docs, F.lit(True)).collect() == []
    untrained = score_documents(
        create_documents_df(spark, [make_document(1, "a b")]), F.lit(False)
    ).first()
    assert (untrained.base_score, untrained.bits_per_byte) == (0, pytest.approx(8))


def test_held_out_text_has_higher_likelihood_than_shuffled_text(
    spark, sample_dir, tmp_path
):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    # Synthetic corruption: copies of the first 100 texts with their characters shuffled.
    rng = random.Random(1)
    corrupted_rows = [
        make_document(-1 - n, "".join(rng.sample(text, len(text))))
        for n, text, *_ in rows[:100]
    ]
    create_documents_df(spark, rows + corrupted_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores_df = language_model_scores(spark, str(tmp_path)).filter("held_out")
    medians = dict(
        scores_df.groupBy(F.col("doc_id") < 0).agg(F.median("bits_per_byte")).collect()
    )
    assert medians[False] < 2.5 and medians[True] > 4


def test_model_outperforms_unigram_baseline_on_held_out_text(spark):
    scores_df = language_model_scores(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    gain = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert scores_df.filter("held_out").agg(gain).first()[0] > 0.1
