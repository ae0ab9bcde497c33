"""Additive models whose score is an intercept plus one effect per categorical feature.

Effects are stored in lookup tables, so there is no limit on feature cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import LookupTable


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and one lookup table per feature, mapping each value to its ``effect``."""

    intercept: float
    effects: tuple[LookupTable, ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. Null is its own category, and unseen values contribute zero."""
        scored_df = df.withColumn("score", F.lit(self.intercept))
        updated_score = F.col("score") + F.coalesce("effect", F.lit(0))
        for effect_lookup in self.effects:
            joined_df = effect_lookup.attach(scored_df, origin=df)
            scored_df = joined_df.withColumn("score", updated_score).drop("effect")
        return scored_df


def fit_additive(
    aggregated_df: DataFrame, intercept: float, estimators: Mapping[str, Column]
) -> AdditiveModel:
    """Fit the features sequentially, each on the residuals of the previous ones.

    ``aggregated_df`` is the aggregated training data. ``estimators`` maps each feature to an
    aggregate expression that estimates a value's effect from its rows and their current ``score``.
    """
    model = AdditiveModel(intercept)
    for feature, estimator in estimators.items():
        effects_df = (
            model.score(aggregated_df).groupBy(feature).agg(estimator.alias("effect"))
        )
        model = AdditiveModel(
            intercept, (*model.effects, LookupTable(effects_df, [feature]))
        )
    return model
