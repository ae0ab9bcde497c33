"""Tests for incremental jobs, which build on state persisted by earlier runs."""

import itertools

import pytest
from pyspark.sql import functions as F

from tallymill.jobs import daily_sheets, trips
from tallymill.jobs.sales import SALES
from tallymill.sinks.versioned import VersionedTable
from tallymill.sources.tables import read_input
from tallymill.statements import load_statement
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.faults import list_data_files, inject_call_failures
from tests.support.tables import (
    at,
    day,
    create_input_df,
    make_snapshot_rows,
    make_sales_row,
    make_trip,
)


def create_snapshots_df(spark, rows_by_day):
    return create_input_df(spark, "title_snapshots", make_snapshot_rows(rows_by_day))


def test_daily_refresh_loads_requested_date_and_defaults_to_latest(spark, lake):
    snapshots_df = create_snapshots_df(
        spark,
        {1: [make_sales_row(year="1999")], 3: [make_sales_row(), make_sales_row(2)]},
    )

    def read_yearly_counts():
        return lake.warehouse.read(SALES.summary_table).select("year", "num_games")

    daily_sheets.refresh_from_snapshot(snapshots_df, lake, day(1))
    assert_same_rows(read_yearly_counts(), [(1999, 1)])
    daily_sheets.refresh_from_snapshot(snapshots_df, lake)
    assert_same_rows(read_yearly_counts(), [(2006, 2)])
    with pytest.raises(LookupError, match="2024-03-02"):
        daily_sheets.refresh_from_snapshot(snapshots_df, lake, day(2))
    assert_same_rows(read_yearly_counts(), [(2006, 2)])


def test_validate_and_publish_keeps_latest_valid_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "published"))

    def publish(rows_by_day):
        report_df = daily_sheets.validate_and_publish(
            create_snapshots_df(spark, rows_by_day), str(tmp_path)
        )
        return [
            row.published_date for row in report_df.orderBy("snapshot_date").collect()
        ]

    assert publish({1: [make_sales_row(None)]}) == [None]
    assert not table.exists()

    assert publish({1: [make_sales_row(None)], 2: [make_sales_row(name="Good")]}) == [
        None,
        day(2),
    ]
    files_before = list_data_files(table.root)
    assert publish(
        {2: [make_sales_row(name="Good")], 3: [make_sales_row(), make_sales_row()]}
    ) == [day(2), day(2)]
    assert publish({4: [make_sales_row(global_sales="-")]}) == [day(2)]
    assert publish({1: [make_sales_row(name="Older")]}) == [day(1)]
    assert list_data_files(table.root) == files_before
    assert_same_rows(table.read().select("name"), [("Good",)])

    publish({2: [make_sales_row(name="Good"), make_sales_row(2, name="Late")]})
    assert_same_rows(table.read().select("name"), [("Good",), ("Late",)])


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path, order):
    snapshots_df = read_input(spark, awkward_dir, "title_snapshots")
    bounds = list(itertools.pairwise([0, 100, 250, 10_000]))
    for start, end in (bounds[i] for i in order):
        batch_df = snapshots_df.filter(F.col("record_id").between(start, end - 1))
        merged_df = daily_sheets.merge_batch(batch_df, str(tmp_path))
    assert_matches_sql(merged_df, load_statement("merged_titles"), awkward_dir)


def test_incremental_history_matches_full_rebuild(spark, awkward_dir, tmp_path):
    snapshots_df = read_input(spark, awkward_dir, "title_snapshots")
    daily_sheets.update_history(
        snapshots_df.filter(F.col("snapshot_date") == day(1)), str(tmp_path)
    )
    daily_sheets.update_history(snapshots_df, str(tmp_path))
    files_before = list_data_files(tmp_path)
    history_df = daily_sheets.update_history(snapshots_df, str(tmp_path))
    assert list_data_files(tmp_path) == files_before
    assert_matches_sql(history_df, load_statement("title_history"), awkward_dir)


def test_history_includes_late_arriving_rows(spark, tmp_path):
    alpha = make_sales_row(name="Alpha")
    beta = make_sales_row(name="Beta")
    rows = make_snapshot_rows({1: [alpha, beta], 2: [alpha], 3: [beta]})

    def update_validity_periods():
        history_df = daily_sheets.update_history(
            create_input_df(spark, "title_snapshots", rows), str(tmp_path)
        )
        return history_df.select("name", "valid_from", "valid_to", "version")

    alpha_period = ("Alpha", day(1), day(3), 1)
    beta_periods = [("Beta", day(1), day(2), 1), ("Beta", day(3), None, 2)]
    assert_same_rows(update_validity_periods(), [alpha_period, *beta_periods])
    rows.append(
        {
            **beta,
            "record_id": 9,
            "snapshot_date": day(2),
            "received_at": at("2024-03-05"),
        }
    )
    assert_same_rows(
        update_validity_periods(), [alpha_period, ("Beta", day(1), None, 1)]
    )


@pytest.mark.parametrize("after_upsert", [False, True])
def test_trip_load_resumes_from_failed_batch(
    spark, awkward_dir, tmp_path, monkeypatch, after_upsert
):
    records_df = read_input(spark, awkward_dir, "taxi_trips")
    inject_call_failures(
        monkeypatch, VersionedTable, "upsert", numbers={2}, after=after_upsert
    )
    with pytest.raises(OSError, match="planted"):
        trips.load_new_batches(records_df, str(tmp_path))
    first_batch_files = list_data_files(tmp_path / "trips" / "batch=2024-01")

    summary_df = trips.load_new_batches(records_df, str(tmp_path))
    assert_matches_sql(summary_df, load_statement("batched_trip_summary"), awkward_dir)
    assert list_data_files(tmp_path / "trips" / "batch=2024-01") == first_batch_files
    stored_df = spark.read.parquet(str(tmp_path / "trips"))
    assert stored_df.count() == records_df.filter("passenger_count > 0").count()


def test_late_trip_rewrites_only_affected_date(spark, tmp_path):
    records = [make_trip(1), make_trip(2, pickup="2024-03-02 10:00:00")]
    trips.load_new_batches(create_input_df(spark, "taxi_trips", records), str(tmp_path))
    for record_id in (3, 4):
        files_before = list_data_files(tmp_path / "summary")
        records.append(make_trip(record_id, received_at=at("2024-04-20")))
        summary_df = trips.load_new_batches(
            create_input_df(spark, "taxi_trips", records), str(tmp_path)
        )
        new_files = [
            str(path)
            for path in list_data_files(tmp_path / "summary")
            if path not in files_before
        ]
        assert_same_rows(
            spark.read.parquet(*new_files).select("trip_date"), [(day(1),)]
        )
    counts_df = summary_df.select("trip_date", "total_trips", "batch_count")
    assert_same_rows(counts_df, [(day(1), 3, 2), (day(2), 1, 1)])


def test_subsequent_loads_for_same_month_upsert_trips(spark, tmp_path):
    def load(*records):
        summary_df = trips.load_new_batches(
            create_input_df(spark, "taxi_trips", records), str(tmp_path)
        )
        return {row.trip_date.day: row.total_trips for row in summary_df.collect()}

    assert load(
        make_trip(1), make_trip(2), make_trip(3, pickup="2024-03-02 10:00:00")
    ) == {1: 2, 2: 1}
    assert load(make_trip(4)) == {1: 3, 2: 1}
    assert load(make_trip(5)) == load(make_trip(5)) == {1: 4, 2: 1}
    assert load(make_trip(3, pickup="2024-03-09 10:00:00")) == {1: 4, 9: 1}
    stored_df = spark.read.parquet(str(tmp_path / "trips")).select("record_id")
    assert_same_rows(stored_df, [(n,) for n in range(1, 6)])


def test_input_is_scanned_twice_regardless_of_batch_count(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        make_trip(month, received_at=at(f"2024-0{month}-20")) for month in range(3, 7)
    ]
    records_df = create_input_df(spark, "taxi_trips", rows)
    summary_df = trips.load_new_batches(
        records_df.mapInArrow(count_rows, records_df.schema), str(tmp_path)
    )
    assert summary_df.first().batch_count == len(rows)
    assert rows_read.value == 2 * len(rows)
