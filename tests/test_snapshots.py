"""Tests for daily snapshot processing: shuffle plans, edge-case rows and key skew."""

import re

import pytest
from pyspark.sql import functions as F

from tallymill.operators.layout import in_skewed_partition
from tallymill.plans.sales.daily import SALES_SNAPSHOT_SPEC, stage_snapshots
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    day,
    create_input_df,
    make_snapshot_rows,
    make_sales_row,
)

DATES = [day(1), day(2), day(3)]
GAMES = [make_sales_row(name=f"Game {i}") for i in range(400)]
KEY_COLUMNS = ["name", "platform"]


def create_staged_df(spark, rows):
    return stage_snapshots(create_input_df(spark, "title_snapshots", rows))


def make_edge_case_rows(num_duplicates):
    """Build snapshot rows with null keys, null and empty strings, and a duplicate ``record_id``."""
    alpha_row = make_sales_row(global_sales="NaN")
    empty_key_row = make_sales_row(name="", platform="")
    invalid_rows = [
        make_sales_row(name=None),
        make_sales_row(platform=None),
        make_sales_row(year="N/A"),
        {},
    ]
    superseded_rows = [
        make_sales_row(global_sales=str(i)) for i in range(num_duplicates)
    ]
    rows = make_snapshot_rows(
        {
            1: [*GAMES, *superseded_rows, alpha_row, empty_key_row, *invalid_rows],
            2: [*GAMES, *superseded_rows, alpha_row, alpha_row, *invalid_rows],
            3: [*GAMES, *superseded_rows, empty_key_row, alpha_row],
        }
    )
    return [*rows, {**rows[-1], "genre": ""}, rows[-1]]


@pytest.fixture
def shuffle_keys(capsys):
    """Return a function that lists the keys of each shuffle in a query plan, last shuffle first."""

    def get_shuffle_keys(df):
        df.explain()
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
        )
        return [re.findall(r"(\w+)#", columns) for columns in shuffles]

    return get_shuffle_keys


@pytest.mark.parametrize(
    "operator", [SALES_SNAPSHOT_SPEC.history, SALES_SNAPSHOT_SPEC.diff]
)
def test_snapshots_are_shuffled_once(spark, shuffle_keys, operator):
    assert shuffle_keys(
        operator(create_staged_df(spark, make_edge_case_rows(0)), DATES)
    ) == [KEY_COLUMNS]


@pytest.mark.parametrize(
    "operator", [SALES_SNAPSHOT_SPEC.history, SALES_SNAPSHOT_SPEC.diff]
)
def test_skewed_key_is_deduplicated_before_final_shuffle(spark, shuffle_keys, operator):
    result_df = operator(create_staged_df(spark, make_edge_case_rows(100)), DATES)
    assert shuffle_keys(result_df) == [KEY_COLUMNS, [*KEY_COLUMNS, "snapshot_date"]]


@pytest.mark.parametrize("dominant", [None, 7])
def test_only_hot_key_partition_is_flagged_as_skewed(spark, dominant):
    key = F.when(F.col("id") % 5 == 0, dominant).otherwise(F.col("id"))
    df = spark.range(5000).select(key.alias("key"))
    flagged_df = df.withColumn("is_crowded", in_skewed_partition(df, ["key"]))
    partitioned_df = flagged_df.repartition(8, "key").withColumn(
        "partition", F.spark_partition_id()
    )
    has_hot_key = F.bool_or(F.col("key").eqNullSafe(dominant))
    result_df = (
        partitioned_df.groupBy("partition", "is_crowded")
        .agg(has_hot_key)
        .drop("partition")
    )
    assert_same_rows(result_df, [(True, True)] + [(False, False)] * 7)


@pytest.mark.parametrize(
    "operator", [SALES_SNAPSHOT_SPEC.history, SALES_SNAPSHOT_SPEC.diff]
)
def test_input_without_valid_rows_gives_empty_output(spark, operator):
    assert operator(create_staged_df(spark, []), []).collect() == []
    assert (
        operator(
            create_staged_df(spark, make_snapshot_rows({1: [{}], 2: [{}]})), DATES
        ).collect()
        == []
    )


@pytest.mark.parametrize("repeats", [0, 100])
def test_history_handles_edge_case_rows(spark, repeats):
    history_df = SALES_SNAPSHOT_SPEC.history(
        create_staged_df(spark, make_edge_case_rows(repeats)), DATES
    )
    assert_same_rows(
        history_df.select(
            "name", "valid_from", "valid_to", "version", "genre", "global_sales"
        ),
        [
            ("Alpha", day(1), day(3), 1, None, float("nan")),
            ("Alpha", day(3), None, 2, "", float("nan")),
            ("", day(1), day(2), 1, None, 1.0),
            ("", day(3), None, 2, None, 1.0),
            *[(game["name"], day(1), None, 1, None, 1.0) for game in GAMES],
        ],
    )


@pytest.mark.parametrize("repeats", [0, 100])
def test_diff_handles_edge_case_rows(spark, repeats):
    assert_same_rows(
        SALES_SNAPSHOT_SPEC.diff(
            create_staged_df(spark, make_edge_case_rows(repeats)), DATES
        ),
        [
            (day(2), "", "", day(1), "removed", []),
            (day(3), "", "", day(2), "added", []),
            (day(3), "Alpha", "P1", day(2), "changed", ["genre"]),
        ],
    )
