"""Document fingerprinting with FracMinHash sketches (Irber et al., 2022).

A sketch contains every word shingle hash in the lowest ``1 / scale`` of the hash range. All
sketches sample the same shingles, so containment can be estimated between texts of very different
lengths, and sketches can be merged by union. Sketches are only comparable if they were built with
the same parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    as_lists,
    list_lengths,
    apply_text_udf,
    segment_offsets,
    split_words,
)
from tallymill.llm.ranges import materialize_with_row_id
from tallymill.operators.joins import LookupTable

_HASH_RANGE = 1 << 63
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sketch(
    text: Column | str = "text", *, scale: int = 8, shingle_words: int = 5
) -> Column:
    """Compute the sketch of a full text as an ascending array of distinct hashes.

    Case and whitespace are normalized. A text shorter than ``shingle_words`` words forms a single
    shingle, and a text that is null or has no words has an empty sketch. Every other text retains
    at least its minimum hash, even above the threshold, so short texts remain distinguishable.
    """
    sketch_func = partial(
        _compute_sketches, threshold=_HASH_RANGE // scale, shingle_words=shingle_words
    )
    return apply_text_udf(sketch_func, "array<bigint>", text)


def as_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``, or 1 if ``query`` is empty."""
    intersection = F.array_intersect(query, reference)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(query)), F.lit(1.0))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles, or 1 if both sketches are empty."""
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge the ``sketch`` column per group, or globally if ``keys`` is empty.

    A merged sketch grows with its group, so it is returned as one row per ``hash``, not an array.
    """
    return sketches_df.select(*keys, F.explode("sketch").alias("hash")).distinct()


def estimate_corpus_containment(
    sketches_df: DataFrame, corpus_sketch: DataFrame
) -> DataFrame:
    """Estimate each document's containment in a corpus, given the corpus's merged sketch.

    Returns ``doc_id`` and ``containment`` for each row of ``sketches_df``. Containment is null for
    an empty sketch. Hashes shared by many documents are spread across tasks to avoid skew.
    """
    indexed_df = materialize_with_row_id(sketches_df.select("doc_id", "sketch"), "row")
    doc_hashes = indexed_df.select(
        "row", "doc_id", F.explode_outer("sketch").alias("hash")
    )
    corpus_hashes = (
        corpus_sketch.select("hash").distinct().withColumn("is_shared", F.lit(True))
    )
    joined_df = LookupTable(corpus_hashes, ["hash"]).attach(doc_hashes)
    containment = F.try_divide(F.count("is_shared"), F.count("hash")).alias(
        "containment"
    )
    return joined_df.groupBy("row", "doc_id").agg(containment).drop("row")


def _compute_sketches(
    texts: pa.Array, threshold: int, shingle_words: int
) -> pa.ListArray:
    hashes, counts = _hash_shingles(split_words(pc.utf8_lower(texts)), shingle_words)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    limits = np.full(len(texts), threshold - 1)
    min_hashes = np.minimum.reduceat(hashes, segment_offsets(counts)[counts > 0])
    limits[counts > 0] = np.maximum(min_hashes, threshold - 1)

    is_sampled = hashes <= limits[text_ids]
    order = np.lexsort((hashes[is_sampled], text_ids[is_sampled]))
    hashes = hashes[is_sampled][order]
    text_ids = text_ids[is_sampled][order]
    is_first = (np.diff(hashes, prepend=-1) != 0) | (np.diff(text_ids, prepend=-1) != 0)
    return as_lists(
        hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
    )


def _hash_shingles(
    words: pa.ListArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all 63-bit shingle hashes, concatenated in text order, and the count per text."""
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    vocab_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]

    lengths = list_lengths(words)
    counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    starts = np.arange(counts.sum()) + np.repeat(
        segment_offsets(lengths) - segment_offsets(counts), counts
    )
    text_lengths = np.repeat(lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes += word_hashes.take(starts + offset, mode="clip") * (
            offset < text_lengths
        )
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes >> np.uint64(1)).astype(np.int64), counts
