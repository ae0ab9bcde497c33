"""Language model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984).

The model is a trie of byte contexts, pretrained on the training documents and stored as one
DataFrame per depth. A byte is coded in the longest context in which it was observed. Each longer
context incurs an escape, weighted at half a count per distinct byte (Howard's method D), and its
observed bytes are excluded from shorter contexts. A shorter context counts a byte only when it is
new to the longer one (update exclusion), since it is only consulted then. Counts are not pruned.

Texts are normalized by lowercasing A-Z, joining words with single spaces and adding an end marker.
A context and its next byte are packed into one integer, with the oldest byte most significant.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.llm.batches import as_lists, segment_offsets, split_words
from tallymill.llm.documents import sanitize_utf8
from tallymill.llm.terms import TermValues, count_terms, sum_term_values
from tallymill.scratch import materialize

MAX_ORDER = 6
# This byte never occurs in UTF-8, so it can serve as both start padding and the end marker.
BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256
_ESCAPE_SHARE = 0.5
# One word uses about as much task memory as this many packed n-grams.
_GRAMS_PER_WORD = 3


def score_documents(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 5,
    max_broadcast: int = 400_000,
) -> DataFrame:
    """Score each full text with models trained on the rows where ``is_training`` is true.

    Returns one row per input row (none for empty input) with ``doc_id``, ``is_training`` and:

    - ``score``, the log10 probability under PPM with contexts of up to ``order`` bytes, and
      ``bits_per_byte``, its length-normalized equivalent for comparing texts;
    - ``base_score``, the log10 probability under a word unigram baseline with add-one smoothing;
    - ``n_tokens`` (words plus an end token), ``n_known`` (those seen in training) and ``train_tokens``.

    A null or empty text has only the end marker. Duplicate rows each count in training, and a null
    ``is_training`` is treated as false. Without training rows, all bytes are equally likely.
    At most ``max_broadcast`` words, and three times as many n-grams, are broadcast. The rest are
    joined, so the limit does not affect scores.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    texts = docs.select(
        "doc_id",
        is_training.eqNullSafe(True).alias("is_training"),
        sanitize_utf8().alias("text"),
    )

    extract_ngrams = partial(_extract_byte_ngrams, order=order)
    ngrams = score_ngrams(
        materialize(count_terms(texts, extract_ngrams, "bigint")), order
    )
    ngrams = materialize(ngrams).withColumn("n_bytes", F.lit(1.0))

    words = materialize(count_terms(texts, _tokenize, "string"))
    is_known = F.col("count") > 0
    train_tokens, vocab_size = words.agg(
        F.zeroifnull(F.sum("count")), F.count_if(is_known)
    ).first()
    words = words.select(
        "term",
        "uses",
        F.log10((F.col("count") + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        F.lit(1.0).alias("n_tokens"),
        is_known.cast("double").alias("n_known"),
    )

    tables = [
        TermValues(extract_ngrams, ngrams, max_broadcast * _GRAMS_PER_WORD),
        TermValues(_tokenize, words, max_broadcast),
    ]
    return sum_term_values(texts, tables).select(
        "doc_id",
        "is_training",
        F.col("n_tokens").cast("bigint"),
        F.col("n_known").cast("bigint"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (F.col("score") / F.log10(F.lit(0.5)) / F.col("n_bytes")).alias(
            "bits_per_byte"
        ),
    )


def score_ngrams(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the ``score`` of each ``term``: log10 P(last byte | context).

    ``ngrams`` contains every n-gram to score, with its ``uses`` and its training ``count``, which
    may be zero. A context has at most 256 next bytes and 256 child contexts, so none of the windows
    or joins here can have a hot key.
    """
    levels = [ngrams]
    for depth in reversed(range(order)):
        by_suffix = levels[0].groupBy(_suffix(depth).alias("term"))
        levels.insert(
            0, materialize(by_suffix.agg(F.count_if(F.col("count") > 0).alias("count")))
        )

    # "fallback" is the probability of a row's byte after escaping from its context.
    unseen_bytes = F.greatest(_ALPHABET_SIZE - F.col("distinct"), F.lit(1))
    nodes = _with_context_counts(levels[0]).withColumn("fallback", 1 / unseen_bytes)
    for depth, level in enumerate(levels[1:]):
        parent = F.struct("count", "total", "distinct", "fallback").alias("parent")
        parents = nodes.select(F.col("term").alias("suffix"), parent)
        nodes = _with_context_counts(
            level.join(parents, _suffix(depth) == F.col("suffix"))
        )
        excluded_count = F.sum(F.when(F.col("count") > 0, F.col("parent.count"))).over(
            _context_window()
        )
        fallback = _byte_probability(
            count=F.col("parent.count"),
            total=F.col("parent.total") - F.zeroifnull(excluded_count),
            distinct=F.col("parent.distinct") - F.col("distinct"),
            fallback=F.col("parent.fallback"),
        )
        nodes = nodes.withColumn("fallback", fallback)

    probability = _byte_probability(
        *map(F.col, ["count", "total", "distinct", "fallback"])
    )
    return nodes.select("term", "uses", F.log10(probability).alias("score"))


def _byte_probability(
    count: Column, total: Column, distinct: Column, fallback: Column
) -> Column:
    """Return a byte's probability in one context. An empty context has no escape penalty."""
    weight = F.when(count > 0, count - _ESCAPE_SHARE).otherwise(
        distinct * _ESCAPE_SHARE * fallback
    )
    return F.when(total == 0, fallback).otherwise(weight / total)


def _with_context_counts(level: DataFrame) -> DataFrame:
    counts = {"total": F.sum("count"), "distinct": F.count_if(F.col("count") > 0)}
    return level.withColumns(
        {name: count.over(_context_window()) for name, count in counts.items()}
    )


def _context_window() -> WindowSpec:
    return Window.partitionBy(F.shiftright("term", 8))


def _suffix(depth: int) -> Column:
    """Truncate a term to a context of ``depth`` bytes and its next byte."""
    return F.col("term").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercased words plus an end token, which is uppercase to avoid collisions."""
    end_token = pa.scalar("END", texts.type)
    return split_words(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts), end_token, _space_scalar(texts)
        )
    )


def _extract_byte_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    normalized = pc.binary_join(
        split_words(pc.ascii_lower(texts)), _space_scalar(texts)
    ).cast(pa.binary())
    lengths = pc.binary_length(normalized).to_numpy().astype(np.int64) + 1
    stream = b"".join(
        BOUNDARY * order + text + BOUNDARY for text in normalized.to_pylist()
    )

    # Read eight bytes at every offset, then drop the n-grams that cross into the next text.
    windows = np.ndarray(len(stream), ">u8", stream + bytes(8), strides=1)
    in_bounds = np.ones(len(stream), bool)
    in_bounds[
        (segment_offsets(lengths + order) + lengths)[:, None] + np.arange(order)
    ] = False
    ngrams = (windows >> np.uint64(8 * (7 - order)))[in_bounds]
    return as_lists(ngrams.view(np.int64), lengths)


def _space_scalar(texts: pa.Array) -> pa.Scalar:
    return pa.scalar(" ", texts.type)
