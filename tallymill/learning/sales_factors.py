"""Rate publishers, controlling for platform and genre, with iterative proportional fitting.

A row's expected sales are the overall mean times its platform, genre and publisher factors. Each
iteration refits the factors in that order so that expected and actual totals match per category.
The platform factor is fitted first and absorbs the mean, so the mean is never computed.

The input is scanned once and aggregated to one *cell* per publisher and *market*, where a market
is a (platform, genre) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.casts import finite_or_null
from tallymill.operators.joins import LookupTable
from tallymill.scratch import materialize

_MARKET_KEYS = ("platform", "genre")


def fit_publisher_factors(staged_df: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each publisher's totals and fitted ``sales_factor``, using only positive sales.

    Market and publisher factors are materialized as lookup tables and joined in each iteration.
    """
    cells = materialize(
        staged_df.filter(finite_or_null("global_sales") > 0)
        .groupBy(*_MARKET_KEYS, "publisher")
        .agg(F.count("*").alias("games"), F.sum("global_sales").alias("sales"))
    )
    market_fitted_df = cells.withColumn("genre_factor", F.lit(1.0))
    fitted_df = market_fitted_df.withColumn("sales_factor", F.lit(1.0))
    for _ in range(num_iterations):
        market_fitted_df = _estimate_market_factors(fitted_df).attach(cells)
        fitted_df = _estimate_publisher_factors(market_fitted_df).attach(
            market_fitted_df
        )
    return fitted_df.groupBy("publisher").agg(
        F.sum("games").alias("num_games"),
        F.sum("sales").alias("total_global_sales"),
        F.first("sales_factor").alias("sales_factor"),
    )


def _estimate_market_factors(fitted_df: DataFrame) -> LookupTable:
    def refit_factor(key: str, fixed_factor_col: str) -> Column:
        window = Window.partitionBy(key)
        expected_sales = F.sum(F.col("exposure") * F.col(fixed_factor_col))
        return F.sum("sales").over(window) / expected_sales.over(window)

    markets = (
        fitted_df.groupBy(*_MARKET_KEYS)
        .agg(
            F.count("*").alias("cells"),
            F.sum("sales").alias("sales"),
            F.sum(F.col("games") * F.col("sales_factor")).alias("exposure"),
            F.first("genre_factor").alias("genre_factor"),
        )
        .withColumn("platform_factor", refit_factor("platform", "genre_factor"))
        .withColumn("genre_factor", refit_factor("genre", "platform_factor"))
    )
    return LookupTable(markets.drop("sales", "exposure"), _MARKET_KEYS, "cells")


def _estimate_publisher_factors(market_fitted_df: DataFrame) -> LookupTable:
    expected_sales = F.sum(
        F.col("games") * F.col("platform_factor") * F.col("genre_factor")
    )
    publishers = market_fitted_df.groupBy("publisher").agg(
        F.count("*").alias("cells"),
        (F.sum("sales") / expected_sales).alias("sales_factor"),
    )
    return LookupTable(publishers, ["publisher"], "cells")
