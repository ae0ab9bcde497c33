"""Tests comparing statistical models with brute-force fits and with baselines on held-out rows."""

import datetime
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallymill.learning import queries
from tallymill.learning.demand import forecast_week
from tallymill.learning.fares import estimate_fares
from tallymill.learning.genres import predict_genres
from tallymill.learning.hits import predict_hits
from tallymill.operators.joins import LookupTable
from tallymill.plans.sales.queries import stage_sales
from tallymill.sources.tables import read_input
from tallymill.statements import expand_includes
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.faults import inject_call_failures
from tests.support.tables import (
    create_input_df,
    make_sales_row,
    make_trip,
    write_tables,
)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def split_train_test(predictions_df):
    by_split = group_by_key((row.split, row) for row in predictions_df.collect())
    return by_split["train"], by_split["test"]


def assert_depends_only_on(predictions_df, input_cols, output_col):
    distinct_df = predictions_df.select(*input_cols, output_col).distinct()
    assert distinct_df.count() == distinct_df.select(*input_cols).distinct().count()


@pytest.mark.parametrize(
    "query", [queries.publisher_adjusted_sales, queries.zone_flow_rank]
)
def test_iterative_fits_collect_at_most_one_row_per_call(
    spark, awkward_dir, monkeypatch, query
):
    df_class = type(spark.range(0))
    collect_sizes = [0]
    original_collect = df_class.collect

    def spy_collect(self):
        rows = original_collect(self)
        collect_sizes.append(len(rows))
        return rows

    monkeypatch.setattr(df_class, "collect", spy_collect)
    monkeypatch.delattr(df_class, "toArrow")
    assert query(spark, awkward_dir).count() > 1
    assert max(collect_sizes) <= 1


def test_fare_clipping_matches_numpy_sigma_clipping(spark, data_dir):
    sql = """
        SELECT pu_location_id, list(fare_amount) FROM taxi_trips
        WHERE passenger_count > 0 AND isfinite(fare_amount) AND fare_amount > 0 GROUP BY ALL
    """
    expected = []
    for zone, fares in run_sql(sql, data_dir):
        inliers, passes = np.array(fares), 0
        while passes < 10 and len(inliers) > 1:
            inlier_mask = (
                abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-6
            )
            if inlier_mask.all():
                break
            inliers, passes = inliers[inlier_mask], passes + 1
        stats = float(inliers.mean()), float(inliers.min()), float(inliers.max())
        expected.append((zone, len(fares), len(inliers), passes, *stats))
    assert_same_rows(queries.fare_outlier_clipping(spark, data_dir), expected)


def test_fare_clipping_stops_after_ten_passes_and_keeps_single_fare_zone(
    spark, tmp_path
):
    fares = [5.0] * 50 + [10.0**power for power in range(2, 14)]
    trips = [make_trip(i, fare_amount=fare) for i, fare in enumerate(fares)]
    data_dir = write_tables(
        tmp_path, taxi_trips=[*trips, make_trip(-1, pu_location_id=None)]
    )
    assert_same_rows(
        queries.fare_outlier_clipping(spark, data_dir),
        [(1, 62, 52, 10, 1350 / 52, 5.0, 1000.0), (None, 1, 1, 0, 8.0, 8.0, 8.0)],
    )


def test_fare_clipping_stops_on_convergence(spark, tmp_path, monkeypatch):
    trips = [
        make_trip(i, fare_amount=fare) for i, fare in enumerate([5.0] * 50 + [900.0])
    ]
    write_calls = inject_call_failures(
        monkeypatch, DataFrameWriter, "parquet", numbers=()
    )
    ranges_df = queries.fare_outlier_clipping(
        spark, write_tables(tmp_path, taxi_trips=trips)
    )
    assert_same_rows(ranges_df, [(1, 51, 50, 1, 5.0, 5.0, 5.0)])
    assert len(write_calls) == 5
    assert "Join" not in ranges_df._jdf.queryExecution().toString()


def test_zone_scores_match_exact_pagerank(spark, data_dir):
    sql = """
        SELECT pu_location_id, do_location_id FROM taxi_trips
        WHERE passenger_count > 0 AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    """
    routes = Counter(run_sql(sql, data_dir))
    zones = sorted({zone for route in routes for zone in route})
    size = len(zones)
    counts = np.array([routes[a, b] for a in zones for b in zones]).reshape(size, size)
    transitions = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15) / size
    )
    columns = (
        zones,
        counts.sum(axis=1).tolist(),
        counts.sum(axis=0).tolist(),
        scores.tolist(),
    )
    ranked_df = queries.zone_flow_rank(spark, data_dir)
    assert_same_rows(ranked_df, zip(*columns, strict=True), tolerance=1e-11)


def test_expected_fares_match_least_squares(spark, data_dir):
    sql = """
        SELECT record_id, trip_distance, seconds / 60 AS minutes, fare_amount,
            (fare_amount > 0 AND fare_amount <= 200) IS TRUE
        FROM ${timed_trips}
        WHERE minutes > 0 AND minutes <= 180 AND trip_distance > 0 AND trip_distance <= 100
    """
    rows = run_sql(expand_includes(sql), data_dir)
    train = np.array([(1, *row[1:4]) for row in rows if row[4]]).reshape(-1, 4)
    coefficients = np.linalg.lstsq(train[:, :3], train[:, 3])[0]
    expected = [(*row, float(coefficients @ (1, *row[1:3]))) for row in rows]
    assert_same_rows(queries.fare_model(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("miles", "tariff"),
    [
        ([1.0, 4.0, 2.0, 8.0], (3.0, 2.0, 0.5)),
        ([0.1, 0.2, 0.3, 0.4], (None, None, None)),
        ([0.7, 0.7, 0.7, 0.7], (None, None, None)),
    ],
)
def test_fare_coefficients_are_saved_and_null_when_rank_deficient(
    spark, tmp_path, miles, tariff
):
    trips = [
        make_trip(
            n,
            dropoff=f"2024-03-01 10:0{n}:00",
            trip_distance=x,
            fare_amount=3 + 2 * x + n / 2,
        )
        for n, x in enumerate(miles, start=1)
    ]
    fares_df = estimate_fares(
        create_input_df(spark, "taxi_trips", trips), str(tmp_path)
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)), [tariff])
    assert {row.expected_fare is None for row in fares_df.collect()} == {
        tariff[0] is None
    }


def test_year_model_meets_platform_median_baseline(spark, sample_dir):
    train, test = split_train_test(queries.missing_year_model(spark, sample_dir))
    medians = {
        platform: statistics.median(years)
        for platform, years in group_by_key(
            (row.platform, row.year) for row in train
        ).items()
    }
    global_median = statistics.median(row.year for row in train)
    baseline_error = sum(
        abs(row.year - medians.get(row.platform, global_median)) for row in test
    )
    assert (
        sum(abs(row.year - row.predicted_year) for row in test) <= 1.05 * baseline_error
    )


def test_predicted_genre_is_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        title_sales=[make_sales_row(name="Fifth", genre="Sports"), make_sales_row()],
    )
    genres_df = queries.missing_genre_model(spark, data_dir).select(
        "split", "predicted_genre"
    )
    assert_same_rows(genres_df, [("test", None), ("fill", None)])


def test_duplicate_rows_do_not_dominate_genre_prediction(spark, tmp_path):
    def make_game(name, genre):
        return make_sales_row(name=name, genre=genre, publisher="Acme")

    racing_rows = [make_game(f"{letter} Rally", "Racing") for letter in "ABCDEF"]
    rows = [
        *racing_rows,
        *[make_game("X Rally", "Puzzle")] * 500,
        make_game("Z Rally", None),
    ]
    genres_df = queries.missing_genre_model(
        spark, write_tables(tmp_path, title_sales=rows)
    )
    assert_same_rows(
        genres_df.where("split = 'fill'").select("predicted_genre"), [("Racing",)]
    )


@pytest.mark.parametrize("predict", [predict_genres, predict_hits])
def test_publisher_skewed_only_in_holdout_is_spread_across_partitions(
    spark, monkeypatch, configure, predict
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "31")
    limits = {"max_broadcast_bytes": 0, "rows_per_task": 100}
    monkeypatch.setattr(LookupTable.__init__, "__kwdefaults__", limits)
    staged_df = spark.range(0, 2000, numPartitions=20).selectExpr(
        "id AS rank",
        "if(id < 20, concat('Games ', id), 'Fifth') AS name",
        "if(id < 20, 2001, 2005) AS year",
        *(
            "'P1' AS platform",
            "'Acme' AS publisher",
            "'Racing' AS genre",
            "1D AS global_sales",
        ),
    )
    rows = predict(staged_df).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 2000 and max(Counter(row.task for row in rows).values()) <= 1000


def test_genre_accuracy_meets_second_word_baseline(spark, sample_dir):
    train, test = split_train_test(queries.missing_genre_model(spark, sample_dir))
    by_word = group_by_key(
        (word, row.genre) for row in train for word in row.name.split(" ")[1:2]
    )
    top_genre = {word: statistics.mode(genres) for word, genres in by_word.items()}
    baseline = sum(
        top_genre.get(w) == row.genre for row in test for w in row.name.split(" ")[1:2]
    )
    assert sum(
        row.predicted_genre == row.genre for row in test
    ) >= baseline - 0.02 * len(test)


def test_hit_model_auc_meets_publisher_hit_rate_baseline(spark, sample_dir):
    train, test = split_train_test(queries.million_seller_model(spark, sample_dir))
    is_hit = np.array([row.is_hit for row in test])

    def compute_auc(scores):
        mean_hit_rank = pd.Series(scores).rank()[is_hit].mean()
        return (mean_hit_rank - (is_hit.sum() + 1) / 2) / (~is_hit).sum()

    labels_by_publisher = group_by_key((row.publisher, row.is_hit) for row in train)
    rates = {
        publisher: statistics.fmean(hits)
        for publisher, hits in labels_by_publisher.items()
    }
    global_rate = statistics.fmean(row.is_hit for row in train)
    baseline_auc = compute_auc([rates.get(row.publisher, global_rate) for row in test])
    assert compute_auc([row.hit_probability for row in test]) >= baseline_auc - 0.01


@pytest.mark.parametrize("mixes", [1, 3, 9])
def test_all_clusters_are_used_when_one_region_dominates(spark, tmp_path, mixes):
    rows = [
        make_sales_row(na_sales="10", eu_sales=str(i), jp_sales="0", other_sales="0")
        for i in range(mixes)
    ]
    clusters_df = queries.regional_mix_clusters(
        spark, write_tables(tmp_path, title_sales=rows * 3)
    )
    assert clusters_df.select("cluster_id").distinct().count() == min(mixes, 4)


def test_holdout_labels_do_not_leak_into_models(spark, sample_dir):
    staged_df = stage_sales(spark, sample_dir)
    perturbed_sales = F.when(F.col("year") % 5 == 0, -F.col("global_sales")).otherwise(
        F.col("global_sales")
    )
    assert_same_rows(
        predict_hits(staged_df.withColumn("global_sales", perturbed_sales)).drop(
            "is_hit"
        ),
        predict_hits(staged_df).drop("is_hit"),
    )
    records_df = read_input(spark, sample_dir, "taxi_trips")
    start = queries.FORECAST_START
    history_df = records_df.where(F.col("lpep_pickup_datetime") < str(start))
    assert_same_rows(
        forecast_week(history_df, start).drop("actual_trips"),
        forecast_week(records_df, start).drop("actual_trips"),
    )


def test_forecast_covers_each_known_zone_and_day(spark, data_dir):
    sql = """
        WITH trips AS ${timed_trips}, wanted AS (
            SELECT DISTINCT pu_location_id, DATE '2024-03-25' + unnest(range(7))::INT AS trip_date
            FROM trips WHERE pu_location_id IS NOT NULL AND pickup < DATE '2024-03-25'
        )
        SELECT pu_location_id, trip_date, count(pickup) AS actual_trips
        FROM wanted LEFT JOIN trips USING (pu_location_id, trip_date) GROUP BY ALL
    """
    forecast_df = queries.daily_trip_forecast(spark, data_dir)
    valid_df = forecast_df.where("forecast_trips BETWEEN 0 AND 1e9").drop(
        "forecast_trips"
    )
    assert_matches_sql(valid_df, expand_includes(sql), data_dir)


def test_forecast_outperforms_zone_mean_baselines(spark, sample_dir):
    sql = "SELECT pu_location_id, trip_date FROM ${timed_trips}"
    pickups = Counter(run_sql(expand_includes(sql), sample_dir))
    lookback_dates = [
        queries.FORECAST_START - datetime.timedelta(days) for days in range(1, 29)
    ]
    errors = Counter()
    for zone, date, actual, forecast in queries.daily_trip_forecast(
        spark, sample_dir
    ).collect():
        same_weekday = [
            day for day in lookback_dates if day.weekday() == date.weekday()
        ]
        errors["forecast"] += (forecast - actual) ** 2
        for name, days in {
            "all days": lookback_dates,
            "same weekday": same_weekday,
        }.items():
            errors[name] += (
                statistics.fmean(pickups[zone, day] for day in days) - actual
            ) ** 2
    assert errors["forecast"] == min(errors.values())


def test_forecast_uses_oldest_weeks_but_ignores_outlier_dates(spark):
    def forecast_totals(pickups):
        trips = [
            make_trip(0, f"{date} 10:00:00", pu_location_id=zone)
            for zone, date in pickups
        ]
        forecast_df = forecast_week(
            create_input_df(spark, "taxi_trips", trips), queries.FORECAST_START
        )
        return dict(
            forecast_df.groupBy("pu_location_id").sum("forecast_trips").collect()
        )

    dates = [queries.FORECAST_START - datetime.timedelta(days) for days in range(1, 85)]
    uniform_pickups = [(zone, date) for zone in (1, 2) for date in dates]
    assert forecast_totals(
        [*uniform_pickups, (1, "1970-01-01"), (2, "2009-01-01")]
    ) == pytest.approx({1: 7, 2: 7})
    assert (
        forecast_totals(
            [(1 if date < dates[-20] else zone, date) for zone, date in uniform_pickups]
        )[1]
        > 7.5
    )
