"""Test the shared vocabulary against the ``tokenizers`` library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.tokens import Vocabulary

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2028'.1aZé中",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_token_ids_match_tokenizers_library(vocabulary, token_ids, text):
    ids = vocabulary.encode(text)
    assert ids.tolist() == token_ids(text)
    assert vocabulary.decode(ids) == text


def test_encoding_matches_reference_across_tokens_and_code_points(
    vocabulary, token_ids
):
    tokens = [vocabulary.decode([token_id]) for token_id in range(vocabulary.size - 1)]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    fragments = [
        *(f"{token}\n" for token in tokens),
        *(f"{chr(cp)}'s " for cp in code_points),
    ]
    for start in range(0, len(fragments), 100):
        text = "".join(fragments[start : start + 100])
        assert vocabulary.encode(text).tolist() == token_ids(text)


@pytest.mark.parametrize("unit", ["a", " ", "\n", "中", "\u00a0 "])
def test_encodes_long_runs_of_repeated_characters(vocabulary, token_ids, unit):
    text = f"start {unit * 200_000} end"
    assert vocabulary.encode(text).tolist() == token_ids(text)


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
