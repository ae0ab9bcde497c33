"""Test sequence packing: lossless token ID round trips, full windows and balanced steps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.packing import pack_documents
from tallymill.llm.queries import packed_pieces
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

TIERS = (32, 64, 128)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    return [
        make_document(n, generate_text(n, int(rng.lognormvariate(2.2, 1))))
        for n in range(2500)
    ]


@pytest.fixture(scope="module")
def packed(spark, vocabulary, rows):
    docs_df = create_documents_df(spark, rows).repartition(6)
    return pack_documents(
        docs_df,
        vocabulary,
        end_id=1,
        tiers=TIERS,
        step_tokens=1024,
        devices=4,
        pool_tokens=12_000,
    )


def reconstruct_documents(packed):
    """Reassemble each document from the packed windows and yield ``(doc_id, *token_ids)``."""
    pieces_by_doc = defaultdict(list)
    for window in packed.windows.collect():
        ids = np.frombuffer(window.ids, "<u4").tolist()
        offset = 0
        for piece in window.pieces:
            assert piece.offset == offset and piece.length > 0
            pieces_by_doc[piece.document].append(
                (piece.start, piece, ids[offset : offset + piece.length])
            )
            offset += piece.length
        assert offset == len(ids) == window.tokens <= window.tier
    for pieces in pieces_by_doc.values():
        doc_token_ids = []
        for start, piece, ids in sorted(pieces):
            assert start == len(doc_token_ids)
            doc_token_ids += ids
        assert piece.doc_tokens == len(doc_token_ids)
        yield piece.doc_id, *doc_token_ids


def test_every_token_is_in_exactly_one_piece(packed, rows, token_ids):
    assert sorted(reconstruct_documents(packed)) == [
        (row[0], *token_ids(row[1]), 1) for row in rows
    ]


def test_all_tiers_are_used_and_at_most_one_window_is_not_full(packed):
    windows = packed.windows.collect()
    assert {window.tier for window in windows} == set(TIERS)
    assert sum(window.tokens < window.tier for window in windows) <= 1


def test_long_windows_start_with_a_long_piece_and_few_short_documents_are_split(packed):
    windows = packed.windows.filter("tokens = tier").collect()
    assert all(w.pieces[0].length > w.tier // 2 for w in windows if w.tier > TIERS[0])
    short_doc_pieces = [
        p
        for w in windows
        for p in w.pieces
        if p.start == 0 and p.doc_tokens <= TIERS[-1]
    ]
    assert (
        np.mean([piece.length < piece.doc_tokens for piece in short_doc_pieces]) < 0.2
    )


def test_steps_have_one_tier_and_balanced_device_loads(packed):
    scheduled_df = packed.schedule.join(packed.windows.drop("tier"), "window")
    window_count = packed.windows.count()
    assert sorted(row.sequence_id for row in scheduled_df.collect()) == list(
        range(window_count)
    )

    loads_df = scheduled_df.groupBy("step", "tier", "device").agg(
        F.sum("attention_cost").alias("cost"), F.sum("tier").alias("tokens")
    )
    steps_df = loads_df.groupBy("step", "tier").agg(
        F.sum("tokens"), F.max("cost"), F.avg("cost")
    )
    step_ids, tiers, tokens, max_costs, mean_costs = zip(
        *sorted(steps_df.collect()), strict=True
    )
    assert step_ids == tuple(range(len(step_ids)))
    assert set(tiers[:20]) == set(TIERS)
    assert tokens.count(1024) >= len(tokens) - len(TIERS) and max(tokens) == 1024
    assert sum(max_costs) < 1.03 * sum(mean_costs)


def test_handles_edge_case_rows_and_empty_tables(
    odd_docs, no_docs, vocabulary, token_ids
):
    expected = Counter(
        (row[0], *token_ids(row[1]), 7) for row in make_edge_case_documents()
    )
    assert (
        Counter(reconstruct_documents(pack_documents(odd_docs, vocabulary, end_id=7)))
        == expected
    )
    empty_result = pack_documents(no_docs, vocabulary, end_id=7)
    assert empty_result.pieces().collect() == empty_result.schedule.collect() == []


def test_sample_piece_checksums_match_token_ids(spark, sample_dir, token_ids):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*token_ids(row.text), 1], "<u4") for row in docs
    }
    lengths = Counter()
    for piece in packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert lengths.total() == sum(map(len, tokens_by_doc.values()))
    assert sum(length not in (512, 1024, 2048) for length in lengths.values()) <= 1
