"""Tests for series matching and anomaly scoring, using synthetic data with known results."""

import datetime
import math
import random

from pyspark.sql import functions as F

from tallymill.learning.anomalies import score_trips
from tallymill.learning.queries import trip_anomaly_scores
from tallymill.plans.sales.queries import title_series_matching
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import (
    at,
    create_input_df,
    make_sales_row,
    make_trip,
    write_tables,
)

SERIES = {
    "Marble Rally": [
        *(
            "Marble Rally 2",
            "Marble Rally IV: Night Roads",
            "MARBLE RALLY 3 (Budget Reissue)",
        ),
        *(" Marble  Rally, Part Two", "Marble\u00a0Rally \U0001f3b2", "Marble Raly 5"),
        *("Marble Rally Collection: Harbor Tales / Café Stories", "Marble Rally Спешл"),
    ],
    "Harbor Tales": [
        "Harbor Tales Collection",
        "Harbor-Tales 10",
        "Harbor Tales Спешл",
    ],
    "Harbor Rally": [],
    "Café Stories": [
        "Café Stories Collection",
        'Cafe Stories "Gold" Pack',
        "Café Stories Спешл",
    ],
    "Lone Voyage": ["Lone Voyage Спешл"],
    "Moon Quest": [
        *("Moon Quest 2nd Edition", "Moon Quest Game of the Year Edition"),
        *(
            "Moon Quest 3 Collection",
            "Moon Quest Gold Pack",
            "Moon Quest IV \U0001f3b2",
        ),
    ],
    "The 7 Seas": ["The 7 Seas 2", "The 7 Seas Gold Pack"],
    "The 13 Ghosts": ["The 13 Ghosts II Gold Pack"],
    "The 3 Bears": [],
    "The 100": [],
    "The 300": [],
    "1944": ["1944 II"],
    "Ox": [],
    "Ax": [],
}


def test_matches_sequels_editions_and_typos_to_their_series(spark, tmp_path):
    rows = [
        make_sales_row(
            name=name, platform=platform, publisher="Acme", global_sales=sales
        )
        for series, variants in SERIES.items()
        for name, platform, sales in [(series, "P1", "2"), (series, "P2", "NaN")]
        + [(variant, "P1", "1") for variant in variants]
    ]
    unmatched_rows = [
        make_sales_row(name="Marble Rolly", publisher="Other"),
        make_sales_row(name=" "),
        make_sales_row(name="?"),
    ]
    expected = [
        (series, len(variants) + 1, len(variants) + 2, len(variants) + 2.0, series)
        for series, variants in SERIES.items()
    ]
    assert_same_rows(
        title_series_matching(
            spark, write_tables(tmp_path, title_sales=rows + unmatched_rows)
        ),
        [
            *expected,
            ("Marble Rolly", 1, 1, 1.0, "Marble Rolly"),
            (None, 2, 2, 2.0, "?"),
        ],
    )


def test_every_trip_gets_a_finite_score(spark, data_dir):
    scores_df = trip_anomaly_scores(spark, data_dir).filter(
        "anomaly_score BETWEEN 0 AND 1e6"
    )
    expected_sql = "SELECT record_id FROM taxi_trips"
    assert_matches_sql(scores_df.select("record_id"), expected_sql, data_dir)


def test_contextual_anomalies_score_highest(spark):
    rng = random.Random(5)

    def generate_trip(
        record_id,
        zone,
        distance_factor=1.0,
        duration_factor=1.0,
        fare_factor=1.0,
        start="2024-03-01",
    ):
        miles = distance_factor * zone * math.exp(rng.gauss(0, 0.1))
        minutes = duration_factor * 5 * miles * math.exp(rng.gauss(0, 0.1))
        pickup = at(start) + datetime.timedelta(seconds=rng.randrange(4 * 3600))
        dropoff = pickup + datetime.timedelta(seconds=round(60 * minutes))
        values = dict(
            trip_distance=miles,
            fare_amount=fare_factor * (3 + 2 * miles + 0.2 * minutes),
        )
        return make_trip(
            record_id, str(pickup), str(dropoff), do_location_id=zone, **values
        )

    normal_trips = [
        generate_trip(i, zone=rng.choice([1, 2, 4, 8])) for i in range(4000)
    ]
    anomalous_trips = [
        generate_trip(-1, 1, distance_factor=8),
        generate_trip(-2, 2, duration_factor=3),
        generate_trip(-3, 1, fare_factor=3),
    ]
    rare_trips = [
        generate_trip(-4, 2, start="2071-06-09"),
        generate_trip(-5, 3, distance_factor=2 / 3),
    ]
    scores_df = score_trips(
        create_input_df(
            spark, "taxi_trips", normal_trips + anomalous_trips + rare_trips
        )
    )
    ranking = (
        scores_df.orderBy(F.desc("anomaly_score"))
        .select("record_id", "main_signal")
        .collect()
    )
    assert dict(ranking[:4]) == {-1: "distance", -2: "duration", -3: "fare", -4: "time"}
    assert (-5, "route") in ranking[:40]
