"""Entry points that fit and apply the statistical models on a folder of input tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.learning.anomalies import score_trips
from tallymill.learning.demand import forecast_week, compute_zone_pagerank
from tallymill.learning.fares import estimate_fares, sigma_clip_fare_ranges
from tallymill.learning.genres import predict_genres
from tallymill.learning.hits import predict_hits
from tallymill.learning.regional_mix import cluster_releases
from tallymill.learning.release_years import predict_years
from tallymill.learning.sales_factors import fit_publisher_factors
from tallymill.plans.sales.queries import stage_sales
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_input

# The Monday of the last week in the first quarter of 2024, which the trip feed covers.
FORECAST_START = datetime.date(2024, 3, 25)


def publisher_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's sales performance, controlling for platform and genre."""
    return fit_publisher_factors(stage_sales(spark, data_dir))


def missing_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute release years for rows that cleaning drops because the year is missing."""
    return predict_years(read_input(spark, data_dir, "title_sales"))


def missing_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing genres from title words, publisher and platform."""
    return predict_genres(stage_sales(spark, data_dir))


def million_seller_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a release sells a million copies, from pre-release features."""
    return predict_hits(stage_sales(spark, data_dir))


def regional_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment releases into four clusters by regional sales share."""
    return cluster_releases(stage_sales(spark, data_dir))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tariff on distance and duration, to estimate missing fares and detect outliers."""
    return estimate_fares(
        read_input(spark, data_dir, "taxi_trips"), new_scratch_path(spark, "tariff")
    )


def fare_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's typical fare range by iterative sigma clipping."""
    return sigma_clip_fare_ranges(read_input(spark, data_dir, "taxi_trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank on the graph of observed trips."""
    return compute_zone_pagerank(read_input(spark, data_dir, "taxi_trips"))


def daily_trip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the week from ``FORECAST_START``."""
    return forecast_week(read_input(spark, data_dir, "taxi_trips"), FORECAST_START)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's combined anomaly score from time, route, distance, duration and fare."""
    return score_trips(read_input(spark, data_dir, "taxi_trips"))
