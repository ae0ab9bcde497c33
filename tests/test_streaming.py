"""Tests for streaming jobs with varied batch boundaries, out-of-order data and mid-batch crashes."""

import os
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallymill.functions.times import epoch_seconds
from tallymill.schemas import SALES_CSV_COLUMNS
from tallymill.sources.csv_files import stream_csv
from tallymill.sources.tables import read_input, stream_input
from tallymill.statements import expand_includes, load_statement
from tallymill.streaming import queries, sales, trips
from tallymill.streaming.replay import split_by_arrival
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.faults import inject_call_failures
from tests.support.tables import (
    at,
    day,
    create_input_df,
    make_csv,
    make_trip,
    write_files,
)


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job on three batches, crashing after the second is written but before it commits."""

    def run(start_job, table_name, arrival_col):
        landing_dir = str(tmp_path / "landing")

        def process_available():
            job = start_job(stream_input(spark, landing_dir, table_name), str(tmp_path))
            job.wait()
            return job

        batches = split_by_arrival(
            read_input(spark, awkward_dir, table_name), arrival_col, 3
        )
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(landing_dir)
            if batch_index == 1:
                inject_call_failures(
                    monkeypatch, DataFrameWriter, "parquet", numbers={1}, after=True
                )
                with pytest.raises(StreamingQueryException, match="planted"):
                    process_available()
            job = process_available()
        assert not spark.streams.active
        return job.result()

    return run


def test_deduplication_emits_each_trip_exactly_once(spark, awkward_dir, tmp_path):
    def process_available(is_healthy):
        stream_df = stream_input(spark, f"{tmp_path}/landing", "taxi_trips")
        health_check = F.assert_true(
            F.isnull("record_id") | F.lit(is_healthy), "planted"
        ).isNull()
        job = trips.start_deduplication(stream_df.filter(health_check), str(tmp_path))
        job.wait()
        return job.result()

    trips_df = read_input(spark, awkward_dir, "taxi_trips")
    for batch_index, batch_df in enumerate(
        split_by_arrival(trips_df, F.xxhash64("record_id"), 3)
    ):
        batch_df.write.mode("append").parquet(f"{tmp_path}/landing")
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="planted"):
                process_available(is_healthy=False)
            # Simulate a crash between write and commit: rerun the batch, then delete its commit file.
            process_available(is_healthy=True)
            for commit_file in (tmp_path / "checkpoints" / "trips" / "commits").glob(
                "*1*"
            ):
                commit_file.unlink()
        deduplicated_df = process_available(is_healthy=True)
    expected_sql = "SELECT DISTINCT * EXCLUDE (record_id, received_at) FROM ${records_with_passengers}"
    assert_matches_sql(
        deduplicated_df.drop("record_id"), expand_includes(expected_sql), awkward_dir
    )


def test_zone_demand_counts_on_time_records_and_quarantines_the_rest(
    spark, run_with_a_crash, awkward_dir, tmp_path
):
    windows_df = run_with_a_crash(
        trips.start_zone_demand, "taxi_trips", epoch_seconds("received_at")
    )
    assert_matches_sql(windows_df, load_statement("zone_demand"), awkward_dir)
    quarantined_sql = """
        SELECT * EXCLUDE (pickup, dropoff, seconds, trip_date) FROM ${timed_trips}
        WHERE received_at NOT BETWEEN pickup AND pickup + INTERVAL 24 HOUR
    """
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/untimely"),
        expand_includes(quarantined_sql),
        awkward_dir,
    )


def run_in_batches(spark, start_job, batches, root):
    for records in batches:
        create_input_df(spark, "taxi_trips", records).write.mode("append").parquet(
            f"{root}/landing"
        )
        job = start_job(stream_input(spark, f"{root}/landing", "taxi_trips"), str(root))
        job.wait()
    return job.result()


def test_on_time_trip_in_late_arriving_file_is_counted(spark, tmp_path):
    def make_batch(record_id, date):
        return [
            make_trip(record_id, f"{date} 10:00:00", received_at=at(f"{date} 11:00:00"))
        ]

    batches = [
        make_batch(1, day(1)),
        make_batch(2, day(20)),
        make_batch(3, day(21)),
        make_batch(4, day(1)),
    ]
    windows_df = run_in_batches(spark, trips.start_zone_demand, batches, tmp_path)
    counts_df = windows_df.select(F.day("window_start"), "total_trips")
    assert_same_rows(counts_df, [(1, 2), (20, 1), (21, 1)] * 4)


def test_deduplication_treats_negative_zero_as_zero_but_preserves_sign(spark, tmp_path):
    batches = [[make_trip(1, fare_amount=-0.0)], [make_trip(2, fare_amount=0.0)]]
    deduplicated_rows = run_in_batches(
        spark, trips.start_deduplication, batches, tmp_path
    ).collect()
    assert [(row.record_id, str(row.fare_amount)) for row in deduplicated_rows] == [
        (1, "-0.0")
    ]


def test_deduplication_handles_edge_case_trips_and_duplicate_ids(spark, tmp_path):
    # Synthetic records with duplicate and null IDs, and values that differ only in null position.
    records = [
        make_trip(1),
        make_trip(1, fare_amount=float("nan")),
        make_trip(None, fare_amount=None),
        make_trip(2, pickup=None, dropoff=""),
        make_trip(3, pickup="", dropoff=None),
        {"record_id": 4, "passenger_count": 1},
    ]
    redelivered_records = [{**record, "record_id": 9} for record in records]
    batches = [[*records, *records, {}], [], redelivered_records]
    deduplicated_df = run_in_batches(
        spark, trips.start_deduplication, batches, tmp_path
    )
    assert_same_rows(
        deduplicated_df,
        create_input_df(spark, "taxi_trips", records).drop("received_at"),
    )


def test_trip_digest_is_computed_between_the_two_shuffles(
    spark, tmp_path, configure, capsys
):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "my lake 100%")
    # The state store keeps its four partitions when the job restarts with a different setting.
    for record_id, num_partitions in enumerate(["4", "7"]):
        configure("spark.sql.shuffle.partitions", num_partitions)
        create_input_df(spark, "taxi_trips", [make_trip(record_id)]).write.mode(
            "append"
        ).parquet(landing_dir)
        job = trips.start_deduplication(
            stream_input(spark, landing_dir, "taxi_trips"), root
        )
        job.wait()
        job.queries[0].explain()
        _, salted_stage, scan_stage = capsys.readouterr().out.split("Exchange")
        assert " AS trip#" in salted_stage and " AS salt#" in salted_stage
        assert " AS trip#" not in scan_stage
        assert_same_rows(job.result().select("record_id"), [(0,)])


def test_single_file_is_streamed_in_place_with_session_shuffle_partitions(
    spark, awkward_dir
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    output_uri = queries.stream_daily_trip_summary(session, awkward_dir).inputFiles()[0]
    root = Path(unquote(urlsplit(output_uri).path)).parents[2]
    assert sorted(path.name for path in root.iterdir()) == ["checkpoints", "summary"]
    assert len(list(root.glob("checkpoints/summary/state/0/[0-9]*"))) == 200


def test_files_arriving_between_runs_are_processed_once(spark, tmp_path):
    def process_available():
        stream_df = stream_csv(
            spark, f"{tmp_path}/raw/*.csv", SALES_CSV_COLUMNS, maxFilesPerTrigger="1"
        )
        job = sales.start_cleaning(stream_df, str(tmp_path))
        job.wait()
        return sorted(Path(row.file_path).name for row in job.result().collect())

    csv_text = make_csv("1,Alpha,P1,2006", "1,Alpha,P1,2006", "2,Beta,P1,N/A")
    write_files(tmp_path / "raw", {"a.csv": csv_text, "old/x.csv": csv_text})
    assert process_available() == ["a.csv"] * 2
    write_files(
        tmp_path / "raw", {"b.csv": csv_text, "c.csv": csv_text, "d.txt": csv_text}
    )
    old_timestamp = 1_500_000_000
    os.utime(tmp_path / "raw" / "c.csv", (old_timestamp, old_timestamp))
    assert (
        process_available()
        == process_available()
        == ["a.csv"] * 2 + ["b.csv"] * 2 + ["c.csv"] * 2
    )


def test_partitioned_table_is_streamed_in_place_and_config_is_restored(
    spark, awkward_dir, tmp_path
):
    snapshots_df = read_input(spark, awkward_dir, "title_snapshots")
    snapshots_df.write.partitionBy("snapshot_date").parquet(
        f"{tmp_path}/title_snapshots.parquet"
    )
    original_conf = spark.conf.getAll
    titles_df = queries.stream_snapshot_upsert(spark, str(tmp_path))
    assert_matches_sql(titles_df, load_statement("current_titles"), awkward_dir)
    assert spark.conf.getAll == original_conf


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = stream_input(spark, str(landing_dir), "taxi_trips")
    job = trips.start_daily_summary(
        stream_df, str(tmp_path), interval="100 milliseconds"
    )
    try:
        for count in (1, 2):
            create_input_df(spark, "taxi_trips", [make_trip(count)]).write.mode(
                "append"
            ).parquet(str(landing_dir))
            job.queries[0].processAllAvailable()
            assert_same_rows(job.result().select("total_trips"), [(count,)])
    finally:
        job.stop()
