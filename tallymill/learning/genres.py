"""Genre classification with a decision list (Yarowsky, 1994).

Each title word, publisher and platform has a *rule*: its most frequent genre and a reliability
score. A row is assigned the genre of its most reliable matching rule. A decision list is used
because title words are strongly correlated, which biases methods that sum their evidence, and
because it needs only one row per word regardless of the number of genres.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.learning.splits import assign_split, filter_training_rows
from tallymill.operators.joins import LookupTable
from tallymill.operators.summaries import stable_max_by
from tallymill.scratch import materialize

_CATEGORICAL_FEATURES = ("publisher", "platform")
# Pseudo-count of counterexamples added to every rule, to penalize rules with low support.
_UNCERTAINTY_PENALTY = 2.0
# Leading words identify the series, so they are hashed differently from later occurrences.
_LEADING_WORDS = 2


@dataclass(frozen=True)
class GenreRules:
    """Rules for title words and categorical features, plus a default genre if none matches."""

    words: LookupTable
    labels: tuple[LookupTable, ...]
    default_genre: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> GenreRules:
        """Fit on rows that have a genre, deduplicating first so repeats don't skew the counts."""
        releases_df = materialize(
            train_df.select("name", *_CATEGORICAL_FEATURES, "genre").distinct()
        )
        genre_counts_df = releases_df.groupBy("genre").count()
        return cls(
            words=_fit_rules(_explode_word_hashes(releases_df, "genre"), "word"),
            labels=tuple(
                _fit_rules(releases_df, feature) for feature in _CATEGORICAL_FEATURES
            ),
            default_genre=genre_counts_df.agg(stable_max_by("genre", "count")).first()[
                0
            ],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_genre``, which is null only if the training set was empty."""
        # Key exploded words by a hash of the title, since a title may be thousands of words long.
        title_hash = F.xxhash64("name")
        titles_df = df.groupBy("name").count().withColumn("title", title_hash)
        best_word_rules_df = (
            self.words.attach(_explode_word_hashes(titles_df, "title", "count"))
            .groupBy("title")
            .agg(F.max("word_rule").alias("word_rule"), F.max("count").alias("count"))
        )
        joined_df = LookupTable(best_word_rules_df, ["title"], "count").attach(
            df.withColumn("title", title_hash)
        )
        for rule_lookup in self.labels:
            joined_df = rule_lookup.attach(joined_df, origin=df)
        best_rule = F.greatest(
            *[f"{feature}_rule" for feature in ("word", *_CATEGORICAL_FEATURES)]
        )
        genre = F.coalesce(best_rule["genre"], F.lit(self.default_genre))
        return joined_df.select(*df.columns, genre.alias("predicted_genre"))


def predict_genres(staged_df: DataFrame) -> DataFrame:
    """Assign a ``split`` and a ``predicted_genre`` to every staged row."""
    releases_df = staged_df.select(
        "rank", "name", "platform", "publisher", "genre"
    ).withColumn("split", assign_split(F.length("name"), "genre"))
    return GenreRules.fit(filter_training_rows(releases_df)).predict(releases_df)


def _explode_word_hashes(titles_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Tokenize each title and return one row per token, with its hash in ``word``."""
    tokens = F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    word_hash = F.xxhash64("text", F.least("position", F.lit(_LEADING_WORDS)))
    tokens_df = titles_df.select(
        *passthrough_cols, F.posexplode(tokens).alias("position", "text")
    )
    return tokens_df.select(*passthrough_cols, word_hash.alias("word"))


def _fit_rules(train_df: DataFrame, feature: str) -> LookupTable:
    """Compute the most frequent genre and its reliability for each value of ``feature``."""
    counts_df = train_df.groupBy(feature, "genre").count()
    rule = F.struct(
        (F.max("count") / (F.sum("count") + _UNCERTAINTY_PENALTY)).alias("reliability"),
        stable_max_by("genre", "count").alias("genre"),
    )
    return LookupTable(
        counts_df.groupBy(feature).agg(rule.alias(f"{feature}_rule")), [feature]
    )
