"""Text quality classification with gradient-boosted trees over document-level features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    as_lists,
    list_lengths,
    apply_text_udf,
    segment_sums,
    split_words,
)
from tallymill.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from tallymill.llm.ranges import with_rank
from tallymill.operators.joins import LookupTable
from tallymill.scratch import materialize

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "symbols",
    "words",
    "word_length",
    "short_words",
    "alphabetic_words",
    "commonest_word",
    "stutter",
    "distinct_words",
    "distinct_pairs",
    "distinct_fours",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)
# Kept small so that a text must score poorly on several features to be rejected.
_FEATURES_PER_TREE = 4


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier, small enough to serialize with every task."""

    forest: GradientBoostedTrees

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty text."""
        return apply_text_udf(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.forest.probabilities(extract_text_features(texts)))


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 50_000
) -> QualityClassifier:
    """Fit a text-only classifier on the ``quality`` (0 or 1) of each ``doc_id`` in ``labels``.

    Training uses at most ``max_examples`` labelled documents, taken in hash order. Rows are
    deduplicated, conflicting labels for a document are averaged, and null labels or IDs are
    ignored. With no training examples, every text scores 0.5.
    """
    label = F.avg(F.col("quality").cast("double")).alias("label")
    doc_labels = labels.groupBy("doc_id").agg(label).dropna()
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    distinct_keys = materialize(keyed.select("doc_id", "key").distinct())

    labelled_keys = LookupTable(doc_labels, ["doc_id"]).attach(distinct_keys)
    ranked = with_rank(labelled_keys.dropna().select("key", "label"), ["key"])
    sampled_keys = materialize(ranked.filter(F.col("rank") < max_examples).drop("rank"))

    features_col = apply_text_udf(
        _extract_feature_lists, "array<double>", "text"
    ).alias("statistics")
    featurized = keyed.join(F.broadcast(sampled_keys), "key").select(
        "key", "label", features_col
    )
    examples = featurized.dropDuplicates(["key"]).toArrow().sort_by("key")
    features = (
        pc.list_flatten(examples["statistics"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    model = fit_boosted_trees(
        features, examples["label"].to_numpy(), features_per_tree=_FEATURES_PER_TREE
    )
    return QualityClassifier(model)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Zero-denominator ratios are 0."""
    words = split_words(texts)
    features = {
        **_byte_class_ratios(texts),
        **_extract_word_features(words),
        **_extract_line_features(texts, words),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return as_lists(
        extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    )


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    names = [*_BYTE_CLASSES, "symbols"]
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    sizes = pc.binary_length(texts).to_numpy()
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(names), sizes) + byte_to_class[data]
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * len(names)).reshape(
        -1, len(names)
    )
    return dict(zip(names, counts.T / np.maximum(sizes, 1), strict=True))


def _extract_word_features(words: pa.ListArray) -> dict[str, np.ndarray]:
    counts = list_lengths(words)
    flat_words = words.flatten()
    word_lengths = pc.binary_length(flat_words).to_numpy()
    unigram_ids, text_indices = _factorize_per_text(words)
    bigram_ids = _extend_ngram_ids(unigram_ids, text_indices, 1)
    fourgram_ids = _extend_ngram_ids(bigram_ids, text_indices, 2)
    max_word_freq = np.zeros(len(counts), np.int64)
    np.maximum.at(max_word_freq, text_indices, np.bincount(unigram_ids)[unigram_ids])
    totals = {
        "word_length": segment_sums(word_lengths, counts),
        "short_words": segment_sums(word_lengths <= 3, counts),
        "alphabetic_words": segment_sums(
            np.asarray(pc.utf8_is_alpha(flat_words)), counts
        ),
        "commonest_word": max_word_freq,
        "stutter": segment_sums(np.diff(unigram_ids, prepend=-1) == 0, counts),
        "distinct_words": segment_sums(_is_first_occurrence(unigram_ids), counts),
        "distinct_pairs": segment_sums(_is_first_occurrence(bigram_ids), counts),
        "distinct_fours": segment_sums(_is_first_occurrence(fourgram_ids), counts),
    }
    ratios = {name: values / np.maximum(counts, 1) for name, values in totals.items()}
    return {"words": np.log1p(counts), **ratios}


def _extract_line_features(
    texts: pa.Array, words: pa.ListArray
) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    counts = list_lengths(lines)
    ends_with_period = np.asarray(
        pc.ends_with(pc.ascii_rtrim_whitespace(lines.flatten()), ".")
    )
    return {
        "words_per_line": np.log1p(list_lengths(words) / counts),
        "distinct_lines": segment_sums(
            _is_first_occurrence(_factorize_per_text(lines)[0]), counts
        )
        / counts,
        "finished_lines": segment_sums(ends_with_period, counts) / counts,
    }


def _factorize_per_text(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's ID and text index. Equal values within the same text share an ID."""
    text_indices = np.repeat(np.arange(len(lists)), list_lengths(lists))
    return (
        _factorize_pairs(
            text_indices, lists.flatten().dictionary_encode().indices.to_numpy()
        ),
        text_indices,
    )


def _extend_ngram_ids(
    ngram_ids: np.ndarray, text_indices: np.ndarray, order: int
) -> np.ndarray:
    """Return IDs for n-grams of length ``2 * order``, truncated at the end of each text."""
    next_ids = np.zeros_like(ngram_ids)
    next_ids[:-order] = (ngram_ids[order:] + 1) * (
        text_indices[order:] == text_indices[:-order]
    )
    return _factorize_pairs(ngram_ids, next_ids)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign zero-based IDs to distinct pairs in order of first occurrence."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
