"""Shared document and tokenizer fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from tallymill.llm.tokens import DEFAULT_VOCABULARY, Vocabulary
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    labels = [
        (1, 1, 0),
        (1, 0, 0),
        (3, 0, None),
        (6, None, 0),
        (None, 1, 0),
        (99, 1, 0),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no documents"))


@pytest.fixture
def odd_docs(spark, odd_corpus_dir):
    return with_conflicting_columns(
        spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    )


@pytest.fixture
def no_docs(spark):
    return with_conflicting_columns(create_documents_df(spark, []))


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference tokenizer function that uses the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
