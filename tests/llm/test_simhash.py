"""Test SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallymill.llm.queries import near_duplicates
from tallymill.llm.simhash import find_near_duplicate_pairs, group_near_duplicates
from tallymill.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support.compare import assert_same_rows


def fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for row, row_fingerprint, group in zip(rows, fingerprints, groups, strict=True):
        ids = [rows[n][0] for n in range(len(rows)) if groups[n] == group]
        yield row[0], f"{row_fingerprint:016x}", min(
            set(ids) - {None}, default=None
        ), len(ids)


def test_groups_match_brute_force_comparison(spark, tmp_path):
    # Each text changes one more word, so dissimilar texts are connected transitively.
    words = generate_text(5, 700).split()
    edited_docs = []
    for step in range(80):
        words[step * 8] = f"edit{step}"
        edited_docs.append(make_document(500 - step, " ".join(words)))
    rows = [
        *make_edge_case_documents(),
        *edited_docs,
        *(make_document(n, generate_text(n)) for n in range(20, 60)),
    ]
    expected = list(expected_groups(rows))
    assert (
        max(Counter(group for _, group in {row[1:3] for row in expected}).values()) > 5
    )

    actual_df = near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(actual_df.drop("kept"), expected)
    canonical_rows = actual_df.filter("kept").collect()
    assert all(row.doc_id == row.component_id for row in canonical_rows)
    assert sum(row.group_size for row in canonical_rows) == len(rows)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 4), (1, 4), (2, 4), (2, 900), (3, 60)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(spark, distance, bucket_size):
    rng = random.Random(distance)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        rng.choice(centers) ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for n in range(400)
    }
    signed = sorted(value - 2**64 * (value >> 63) for value in fingerprints)
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in signed], "fingerprint bigint"
    )
    actual = [
        tuple(row)
        for row in find_near_duplicate_pairs(
            fingerprints_df, distance, bucket_size
        ).collect()
    ]
    pairs = combinations(signed, 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    assert set(actual) == expected
    assert len(actual) == len(expected) or bucket_size < len(fingerprints)


def test_handles_column_name_collisions_and_empty_tables(odd_docs, no_docs):
    actual_df = group_near_duplicates(odd_docs).select(
        "doc_id", "component_id", "group_size"
    )
    assert_same_rows(
        actual_df,
        [(row[0], *row[2:]) for row in expected_groups(make_edge_case_documents())],
    )
    assert group_near_duplicates(no_docs).collect() == []
