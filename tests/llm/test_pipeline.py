"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallymill.llm.documents import read_corpus_table
from tallymill.scratch import materialize
from tests.llm.corpus import make_document, split_words, write_corpus

STAGES = dict(corpus_pipeline.STAGES)


def ids_of(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, token_ids
):
    rows = [
        tuple(row)
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    ]
    labels = read_corpus_table(spark, sample_dir, "labels").collect()
    high_quality_ids = {label.doc_id for label in labels if label.quality == 1}
    original_id, text, *_ = max(
        (row for row in rows if row[0] in high_quality_ids), key=lambda row: row[4]
    )
    # Synthetic rows: spam, a duplicate with extra spaces and a near-duplicate with one extra word.
    synthetic_rows = [
        make_document(9001, "BUY!! NOW!! " * 90),
        make_document(9002, text.replace(" ", "  ", 9)),
    ]
    synthetic_rows.append(make_document(9003, f"{text} more"))
    corpus_dir = write_corpus(tmp_path, documents=rows + synthetic_rows, labels=labels)

    results = [read_corpus_table(spark, corpus_dir, "documents")]
    for stage in STAGES.values():
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    raw, filtered, exact_deduped, near_deduped, mixed, _ = map(ids_of, results)
    assert 9001 in raw - filtered
    assert 9002 in filtered - exact_deduped
    assert 9003 in exact_deduped - near_deduped
    assert original_id in near_deduped and len(
        high_quality_ids - filtered.keys()
    ) <= 0.01 * len(high_quality_ids)
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) <= {1, 2, 3}

    texts = {row[0]: row[1] for row in rows}
    word_counts = {n: len(split_words(texts[n])) for n in near_deduped}
    before, after = (
        sum(map(word_counts.get, ids.elements())) for ids in (near_deduped, mixed)
    )
    assert after == pytest.approx(before, rel=0.001)
    expected = {
        n: copies * (len(token_ids(texts[n])) + 1) for n, copies in mixed.items()
    }
    for pieces_df in (results[-1], corpus_pipeline.run(spark, corpus_dir)):
        assert (
            dict(pieces_df.groupBy("doc_id").agg(F.sum(F.length("ids") / 4)).collect())
            == expected
        )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_do_not_modify_edge_case_rows(spark, odd_docs, odd_corpus_dir, name):
    result_df = STAGES[name](spark, odd_docs, odd_corpus_dir)
    assert result_df.dtypes == odd_docs.dtypes
    rows = result_df.collect()
    assert rows and all(map(odd_docs.collect().count, rows))
    if name.endswith("dedup"):
        assert all(rows.count(row) == 1 for row in rows)
        assert [row.doc_id for row in rows].count(1) == 2


def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, odd_corpus_dir, empty_corpus_dir
):
    assert corpus_pipeline.run(spark, odd_corpus_dir).collect()
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
