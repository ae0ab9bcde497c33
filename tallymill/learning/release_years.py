"""Impute missing release years in the sales data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import lenient_int
from tallymill.learning.additive import AdditiveModel, fit_additive
from tallymill.learning.splits import assign_split, filter_training_rows
from tallymill.operators.cleaning import drop_null_rows
from tallymill.scratch import materialize

FIRST_YEAR, LAST_YEAR = 1970, 2030

# Row count at which a category's effect is shrunk by half. Platform is a strong enough
# predictor of release year to need no shrinkage.
_SHRINKAGE_STRENGTH = {"platform": 0, "genre": 30, "publisher": 30}


def fit_year_model(train_df: DataFrame) -> AdditiveModel:
    """Fit a median year per platform, plus a median offset per genre and publisher.

    Medians minimize absolute error. Exact medians are cheap here because scores stay integers,
    which leaves only a few hundred distinct residuals.
    """
    cells = materialize(
        train_df.groupBy(*_SHRINKAGE_STRENGTH, "year").agg(F.count("*").alias("rows"))
    )
    median = cells.agg(F.percentile("year", 0.5, F.col("rows"))).first()[0]

    def shrunk_median(shrinkage: int) -> Column:
        residual = F.percentile(F.col("year") - F.col("score"), 0.5, F.col("rows"))
        return F.round(residual * F.sum("rows") / (F.sum("rows") + shrinkage))

    estimators = {
        feature: shrunk_median(strength)
        for feature, strength in _SHRINKAGE_STRENGTH.items()
    }
    return fit_additive(
        cells, round(median or (FIRST_YEAR + LAST_YEAR) / 2), estimators
    )


def predict_years(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have a name and platform, with ``split`` and ``predicted_year``.

    Unparseable or out-of-range years become null, which assigns the row to the ``fill`` split.
    """
    year = F.col("year")
    games_df = (
        drop_null_rows(raw_df, ["name", "platform"])
        .select(
            "rank",
            "name",
            "platform",
            "genre",
            "publisher",
            lenient_int(year).alias("year"),
        )
        .withColumn("year", F.when(year.between(FIRST_YEAR, LAST_YEAR), year))
        .withColumn("split", assign_split(F.length("name"), "year"))
    )
    predicted_year = F.least(
        F.greatest("score", F.lit(FIRST_YEAR)), F.lit(LAST_YEAR)
    ).cast("int")
    scored_df = fit_year_model(filter_training_rows(games_df)).score(games_df)
    return scored_df.select(*games_df.columns, predicted_year.alias("predicted_year"))
