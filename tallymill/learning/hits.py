"""A model of the probability that a release sells at least a million copies."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import is_finite
from tallymill.learning.additive import AdditiveModel, fit_additive
from tallymill.learning.splits import assign_split, filter_training_rows
from tallymill.scratch import materialize

HIT_SALES_THRESHOLD = 1.0

# Prior strength: each feature value gets this many pseudo-observations at the expected hit rate.
# Publishers vary far more than platforms or genres do, so they get less shrinkage.
_PRIOR_RELEASES = {"publisher": 20, "platform": 500, "genre": 500}


def fit_hit_model(train_df: DataFrame) -> AdditiveModel:
    """Fit an additive model of the log odds of ``is_hit`` on publisher, platform and genre."""
    counts_df = materialize(
        train_df.groupBy(*_PRIOR_RELEASES).agg(
            F.count("*").alias("rows"), F.count_if("is_hit").alias("hits")
        )
    )
    row_count, hit_count = (
        total or 0 for total in counts_df.agg(F.sum("rows"), F.sum("hits")).first()
    )

    def estimate_log_odds_ratio(prior_count: int) -> Column:
        expected_rate = F.sum(F.col("rows") * _sigmoid(F.col("score"))) / F.sum("rows")
        smoothed_rate = (F.sum("hits") + prior_count * expected_rate) / (
            F.sum("rows") + prior_count
        )
        return _logit(smoothed_rate) - _logit(expected_rate)

    estimators = {
        feature: estimate_log_odds_ratio(prior_count)
        for feature, prior_count in _PRIOR_RELEASES.items()
    }
    return fit_additive(
        counts_df,
        math.log((hit_count + 0.5) / (row_count - hit_count + 0.5)),
        estimators,
    )


def predict_hits(staged_df: DataFrame) -> DataFrame:
    """Return ``is_hit``, ``split`` and ``hit_probability`` for every release with finite sales.

    Every fifth release year is held out for testing.
    """
    releases_df = (
        staged_df.filter(is_finite("global_sales"))
        .withColumn("is_hit", F.col("global_sales") >= HIT_SALES_THRESHOLD)
        .select("rank", "name", "platform", "genre", "publisher", "year", "is_hit")
        .withColumn("split", assign_split(F.col("year"), "is_hit"))
    )
    scored_df = fit_hit_model(filter_training_rows(releases_df)).score(releases_df)
    return scored_df.select(
        *releases_df.columns, _sigmoid(F.col("score")).alias("hit_probability")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
