"""Language identification with character n-gram language models.

Each language has an interpolated Kneser-Ney model (Chen and Goodman, 1998), built from n-gram
counts in Spark and stored as sorted arrays of n-gram hashes. The predicted language is the one with
the lowest cross-entropy. Letters are lowercased, and runs of other characters collapse to a space.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    as_lists,
    apply_text_udf,
    segment_offsets,
    segment_sums,
    slice_text_batches,
)
from tallymill.llm.documents import sanitize_utf8
from tallymill.llm.ranges import with_rank
from tallymill.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4
DISCOUNT = 0.75

_START, _SPACE = 1, ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CALIBRATE_EVERY = 5
_PREDICTION_SCHEMA = (
    "struct<best:string,confidence:double,cross_entropy:double,rejected:boolean>"
)


@dataclass(frozen=True)
class HashTable:
    """A mapping from character sequence hashes to values, stored as two arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language n-gram models and their calibration parameters.

    For each language, ``shares`` holds the discounted probability of each n-gram given its context,
    ``backoffs`` the backoff weight of each context, and ``ceilings`` the cross-entropy threshold
    above which a text is rejected. ``alphabet`` counts the known characters, plus one for unknowns.
    """

    languages: tuple[str, ...]
    shares: tuple[HashTable, ...]
    backoffs: tuple[HashTable, ...]
    alphabet: int
    ceilings: tuple[float, ...] = ()
    sharpness: float = 1.0
    length_power: float = 0.5

    def identify(self, text: Column | str = "text") -> Column:
        """Predict the language of each full text, returning a struct of four fields.

        ``best`` is the language with the lowest ``cross_entropy`` (bits per character; ties are
        broken by name), and ``confidence`` is the calibrated probability that it is correct.
        ``rejected`` flags unreliable predictions, such as for an unknown language. If the text is
        null or has no letters, or the model has no languages, ``best`` is ``und`` with confidence 0.
        """
        return apply_text_udf(self._guesses, _PREDICTION_SCHEMA, text)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | context) for each language and n-gram."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / self.alphabet)
        for start in reversed(range(NGRAM_ORDER)):
            suffixes, suffix_ids = np.unique(
                _hash_sequences(ngrams[:, start:]), return_inverse=True
            )
            contexts, context_ids = np.unique(
                _hash_sequences(ngrams[:, start:-1]), return_inverse=True
            )
            for lang_probs, discounted_probs, backoffs in zip(
                probs, self.shares, self.backoffs, strict=True
            ):
                lang_probs *= backoffs.get(contexts, 1.0)[context_ids]
                lang_probs += discounted_probs.get(suffixes, 0.0)[suffix_ids]
        return probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each language, and its normalized length."""
        ngrams, ngram_ids, lengths = _extract_char_ngrams(texts)
        bits = np.zeros((len(texts), len(self.languages)))
        for lang_index, ngram_bits in enumerate(-np.log2(self.probabilities(ngrams))):
            bits[:, lang_index] = segment_sums(ngram_bits[ngram_ids], lengths)
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def confidences(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Convert cross-entropies to probabilities with a softmax that sharpens with text length."""
        margins = entropies - entropies.min(axis=1, keepdims=True)
        odds = np.exp2(
            -self.sharpness * lengths[:, None] ** self.length_power * margins
        )
        return odds / odds.sum(axis=1, keepdims=True)

    def _guesses(self, texts: pa.Array) -> pa.StructArray:
        entropies, lengths = self.cross_entropies(texts)
        is_scorable = (lengths > 0) & bool(self.languages)
        best = np.full(len(texts), len(self.languages))
        confidence, min_entropy = np.zeros((2, len(texts)))
        if is_scorable.any():
            best[is_scorable], min_entropy[is_scorable] = entropies[is_scorable].argmin(
                1
            ), entropies[is_scorable].min(1)
            confidence[is_scorable] = self.confidences(
                entropies[is_scorable], lengths[is_scorable]
            ).max(1)
        fields = {
            "best": pa.array([*self.languages, UNDETERMINED]).take(best),
            "confidence": confidence,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "rejected": (confidence < 0.5)
            | (min_entropy > np.append(self.ceilings, 0)[best]),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_language_identifier(
    docs: DataFrame,
    *,
    texts_per_language: int = 2_500,
    rejection_rate: float = 0.01,
    max_model_entries: int = 20_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier using only the ``text`` and ``lang`` columns of ``docs``.

    Texts are deduplicated, and the first ``texts_per_language`` full texts of each language are
    sampled in hash order. Rows without a language or text are ignored. Every fifth text is held out
    to calibrate confidences and thresholds that reject ``rejection_rate`` of in-language texts.
    The model is sent to every task, so exceeding ``max_model_entries`` n-grams raises ValueError.
    """
    sample = _sample_per_language(docs, texts_per_language)
    is_holdout = (F.col("rank") + 1) % _CALIBRATE_EVERY == 0
    entries = materialize(
        _kneser_ney_entries(_count_ngrams(sample.filter(~is_holdout)))
    )
    if entries.count() > max_model_entries:
        raise ValueError(
            "The models are too large to send to tasks: lower texts_per_language."
        )
    return _calibrate(
        _build_identifier(entries.toArrow()), sample.filter(is_holdout), rejection_rate
    )


def _sample_per_language(docs: DataFrame, texts_per_language: int) -> DataFrame:
    labelled = docs.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    keyed = labelled.select("lang", "text", F.xxhash64("lang", "text").alias("key"))
    ranked = with_rank(keyed.select("lang", "key").distinct(), ["key"], groups=["lang"])
    sampled_keys = materialize(
        ranked.filter(F.col("rank") < texts_per_language).select("key", "rank")
    )
    # Safe to broadcast: there are at most texts_per_language keys per language in the model.
    sample = keyed.join(F.broadcast(sampled_keys), "key").dropDuplicates(["key"])
    return materialize(sample.select("lang", "rank", sanitize_utf8().alias("text")))


def _count_ngrams(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for language in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, ngram_ids, _ = _extract_char_ngrams(lang_texts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": pa.array(
                            ngrams.view(f"U{NGRAM_ORDER}").ravel(), pa.string()
                        ),
                        "count": np.bincount(ngram_ids, minlength=len(ngrams)),
                    }
                )

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, gram string, count bigint"
    )
    return materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )


def _kneser_ney_entries(counts: DataFrame) -> DataFrame:
    """Compute discounted probabilities and backoff weights. Lower orders use continuation counts."""
    counts_by_order = [counts]
    for _ in range(NGRAM_ORDER - 1):
        suffix = F.substring("gram", 2, NGRAM_ORDER).alias("gram")
        counts_by_order.append(counts_by_order[-1].groupBy("lang", suffix).count())
    context_window = Window.partitionBy("lang", "context")
    total = F.sum("count").over(context_window)
    return (
        reduce(DataFrame.unionByName, counts_by_order)
        .withColumn("context", F.left("gram", F.length("gram") - 1))
        .withColumn("share", (F.col("count") - DISCOUNT) / total)
        .withColumn("backoff", DISCOUNT * F.count("*").over(context_window) / total)
    )


def _build_identifier(entries: pa.Table) -> LanguageIdentifier:
    def build_hash_table(
        lang_entries: pa.Table, key_col: str, value_col: str
    ) -> HashTable:
        # Left-padding a sequence with zeros does not change its hash.
        padded = "".join(
            pc.utf8_lpad(lang_entries[key_col], NGRAM_ORDER, "\0").to_pylist()
        )
        hashes, first_indices = np.unique(
            _hash_sequences(_code_points(padded).reshape(-1, NGRAM_ORDER)),
            return_index=True,
        )
        return HashTable(hashes, lang_entries[value_col].to_numpy()[first_indices])

    languages = sorted(entries["lang"].unique().to_pylist())
    entries_by_lang = [
        entries.filter(pc.equal(entries["lang"], language)) for language in languages
    ]
    characters = entries["gram"].filter(pc.equal(entries["context"], "")).unique()
    return LanguageIdentifier(
        languages=tuple(languages),
        shares=tuple(
            build_hash_table(lang_entries, "gram", "share")
            for lang_entries in entries_by_lang
        ),
        backoffs=tuple(
            build_hash_table(lang_entries, "context", "backoff")
            for lang_entries in entries_by_lang
        ),
        alphabet=len(characters) + 1,
    )


def _calibrate(
    model: LanguageIdentifier, texts: DataFrame, rejection_rate: float
) -> LanguageIdentifier:
    def score_batch(batch: pa.Array) -> pa.Array:
        rows = np.column_stack(model.cross_entropies(batch))
        return as_lists(rows.ravel(), np.full(len(rows), rows.shape[1]))

    scored = texts.select(
        "lang", apply_text_udf(score_batch, "array<double>", "text").alias("row")
    ).toArrow()
    rows = (
        pc.list_flatten(scored["row"]).to_numpy().reshape(-1, len(model.languages) + 1)
    )
    labels = pc.index_in(
        scored["lang"], pa.array(model.languages, pa.string())
    ).fill_null(-1)
    is_valid = (labels.to_numpy() >= 0) & (rows[:, -1] > 0)
    labels, entropies, lengths = (
        labels.to_numpy()[is_valid],
        rows[is_valid, :-1],
        rows[is_valid, -1],
    )

    def compute_threshold(lang_index: int) -> float:
        """Return the conformal quantile, or the uniform model's entropy if there are too few texts."""
        lang_entropies = np.sort(entropies[labels == lang_index, lang_index])
        rank = math.ceil((len(lang_entropies) + 1) * (1 - rejection_rate))
        return (
            float(lang_entropies[rank - 1])
            if rank <= len(lang_entropies)
            else math.log2(model.alphabet)
        )

    def log_loss(candidate: LanguageIdentifier) -> float:
        """Compute log loss with Platt-style label smoothing.

        Smoothing prevents overconfidence when the sample has no misclassifications.
        """
        neg_log_probs = -np.log(candidate.confidences(entropies, lengths) + 1e-300)
        return neg_log_probs[
            np.arange(len(labels)), labels
        ].mean() + neg_log_probs.mean() / (len(labels) + 2)

    model = replace(
        model, ceilings=tuple(map(compute_threshold, range(len(model.languages))))
    )
    grid = product(np.exp2(np.arange(-8, 6, 0.5)), (0.25, 0.5, 0.75, 1.0))
    candidates = [
        replace(model, sharpness=scale, length_power=power) for scale, power in grid
    ]
    return min(candidates, key=log_loss) if len(labels) else model


def _extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the n-gram ending at each character, and text lengths.

    A text with no letters has length zero.
    """
    padded = [" " * (NGRAM_ORDER - 1) + text + " " for text in texts.to_pylist()]
    sizes = np.array([len(text) for text in padded])
    code_points = _code_points("".join(padded) + " " * NGRAM_ORDER)
    alphabet = np.flatnonzero(np.bincount(code_points))
    normalized = np.zeros(alphabet[-1] + 1, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    normalized[alphabet] = [_normalize_char(chr(code_point)) for code_point in alphabet]
    is_letter[alphabet] = [chr(code_point).isalpha() for code_point in alphabet]

    symbols = normalized[code_points]
    has_letter = np.logical_or.reduceat(is_letter[code_points], segment_offsets(sizes))
    symbols[:-NGRAM_ORDER][np.repeat(~has_letter, sizes)] = _SPACE
    symbols[segment_offsets(sizes)[:, None] + np.arange(NGRAM_ORDER - 1)] = _START
    symbols[-NGRAM_ORDER:] = _START
    keep_mask = (symbols != _SPACE) | (np.roll(symbols, 1) > _SPACE)

    windows = np.lib.stride_tricks.sliding_window_view(symbols[keep_mask], NGRAM_ORDER)
    scored_indices = np.flatnonzero(windows[:, -1] != _START)
    encoded = pa.array(_hash_sequences(windows)[scored_indices]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[ngram_ids] = scored_indices
    return (
        windows[unique_indices],
        ngram_ids,
        segment_sums(keep_mask[:-NGRAM_ORDER], sizes) - (NGRAM_ORDER - 1),
    )


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_sequences(sequences: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(sequences), np.uint64)
    for characters in sequences.T:
        hashes += characters
        hashes *= _HASH_MULTIPLIER
    return hashes
