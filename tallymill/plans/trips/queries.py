"""Queries that run the trip models, audits and reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.trips import audits, models, reports
from tallymill.sources.tables import read_input


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the trip records that have at least one passenger."""
    return models.filter_trips_with_passengers(_read_trips(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the pickup and dropoff timestamps with dates. Invalid values become null."""
    return models.with_dates(_read_trips(spark, data_dir))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-column staging model from the cleaned trips."""
    return models.stage_trips(models.clean_trips(_read_trips(spark, data_dir)))


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, distance and fares by pickup date."""
    return models.daily_summary(stage_trips(spark, data_dir))


def trip_plausibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per day that are dropped during cleaning or retained with invalid values."""
    return audits.audit_trip_quality(_read_trips(spark, data_dir))


def trip_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag, in days, of each vendor's trip records."""
    return audits.audit_arrival_lag(_read_trips(spark, data_dir))


def trip_refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds with charges per day, reporting retained fares and unmatched refunds."""
    return audits.reconcile_refunds(_read_trips(spark, data_dir))


def trip_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trip volume with the previous week to detect incomplete loads."""
    return reports.compute_daily_trend(_read_trips(spark, data_dir))


def trip_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, distance, fare and typical duration for each pair of zones."""
    return reports.summarize_routes(_read_trips(spark, data_dir))


def trip_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day for fleet sizing."""
    return reports.compute_peak_concurrency(_read_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles for each pickup zone."""
    return reports.estimate_fare_quantiles(_read_trips(spark, data_dir))


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "taxi_trips")
