"""Tests that sketches and samples stay within their error bounds relative to exact counts."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.operators.profiling import find_frequent_values
from tallymill.plans.sales import queries as sales
from tallymill.plans.trips import queries as trips
from tests.support.compare import run_sql
from tests.support.tables import read_rows, make_sales_row, write_tables


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    rows = read_rows(data_dir, "title_sales")
    columns = ("name", "platform", "year", "genre", "publisher")
    exact = Counter(
        (name, row[name]) for row in rows for name in columns if row[name] is not None
    )
    approx = {
        row[:2]: row[2]
        for row in sales.approx_frequent_values(spark, data_dir).collect()
    }
    assert {key for key, count in exact.items() if count >= 0.01 * len(rows)} <= set(
        approx
    )
    for key, estimate in approx.items():
        assert exact[key] >= 0.005 * len(rows)
        assert abs(estimate - exact[key]) <= 0.0025 * len(rows)


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 10, "at the share")
        .when(bucket < 14, "too rare")
        .when(bucket < 50, None)
    )
    value = value.when(F.col("id") < 9000, "in one task").otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(0, 400_000, numPartitions=20).select(value.alias("x"))
    approx = {
        value: count for _, value, count in find_frequent_values(df, ["x"]).collect()
    }
    assert approx == pytest.approx(
        {"at the share": 4000, "in one task": 8550}, abs=1000
    )


def test_fare_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = """
        SELECT pu_location_id, list(fare_amount ORDER BY fare_amount) FROM taxi_trips
        WHERE passenger_count > 0 AND isfinite(fare_amount) GROUP BY pu_location_id
    """
    fares_by_zone = dict(run_sql(sql, data_dir))
    zones = trips.approx_fare_quantiles(spark, data_dir).collect()
    assert len(zones) == len(fares_by_zone)
    for zone, count, *quantiles in zones:
        fares = fares_by_zone[zone]
        assert count == len(fares)
        assert quantiles == sorted(quantiles)
        for prob, fare in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect.bisect_left(fares, fare) + 1
            max_rank = bisect.bisect_right(fares, fare)
            assert min_rank <= max_rank
            assert (
                max(min_rank - prob * count, prob * count - max_rank)
                <= 0.001 * count + 1
            )


def test_stratified_sample_draws_duplicate_rows_independently(spark, tmp_path):
    duplicate_rows = [make_sales_row(name="Copy")] * 20_000
    unique_rows = [make_sales_row(name=f"Game {i}") for i in range(40_000)]
    data_dir = write_tables(tmp_path, title_sales=duplicate_rows + unique_rows)
    counts = Counter(
        row.name for row in sales.sales_stratified_sample(spark, data_dir).collect()
    )
    assert counts.total() == 600
    assert counts["Copy"] == pytest.approx(200, abs=40)
