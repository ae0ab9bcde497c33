"""Tests for the trip jobs, using small synthetic files."""

import gzip

import pytest

from tallymill.jobs import trips
from tallymill.jobs.trips import TRIPS
from tallymill.operators.checks import collect_failed_checks
from tallymill.sources.csv_files import MissingColumnsError
from tests.support.compare import assert_same_rows
from tests.support.faults import list_data_files
from tests.support.tables import (
    TRIP_HEADER,
    day,
    make_download,
    create_input_df,
    make_csv,
    write_files,
)

SHORT_HEADER = "lpep_pickup_datetime,lpep_dropoff_datetime,passenger_count,note"
SHORT_FILE = make_csv(
    "2024-03-01 23:50:00,2024-03-02 00:10:00,2,kept",
    "2024-03-01 08:00:00,2024-03-01 08:20:00,0,dropped",
    header=SHORT_HEADER,
)


def make_trip_file(day_of_month):
    timestamps = f"{day(day_of_month)} 10:00:00,{day(day_of_month)} 10:10:00"
    return gzip.compress(
        make_csv(f"1,{timestamps},1,2,1,2.0,8.0,10.0", header=TRIP_HEADER).encode()
    )


def test_transform_infers_columns_from_header(spark, tmp_path):
    write_files(tmp_path, {"in/a.csv.gz": gzip.compress(SHORT_FILE.encode())})
    cleaned_df = trips.transform_trips(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert cleaned_df.columns == SHORT_HEADER.split(",")
    assert_same_rows(cleaned_df, [(day(1), day(2), 2, "kept")])


@pytest.mark.parametrize("pattern", ["sales.csv", "*.none"])
def test_missing_trip_columns_raise_and_preserve_output(spark, tmp_path, pattern):
    write_files(tmp_path / "in", {"trips.csv": SHORT_FILE, "sales.csv": make_csv()})
    trips.transform_trips(spark, f"{tmp_path}/in/trips.csv", f"{tmp_path}/out")
    original_files = list_data_files(tmp_path / "out")
    with pytest.raises(MissingColumnsError):
        trips.transform_trips(spark, f"{tmp_path}/in/{pattern}", f"{tmp_path}/out")
    assert list_data_files(tmp_path / "out") == original_files


def test_transform_rejects_mismatched_headers(spark, tmp_path):
    swapped_header_csv = SHORT_FILE.replace(
        "passenger_count,note", "note,passenger_count"
    )
    write_files(tmp_path / "in", {"a.csv": SHORT_FILE, "b.csv": swapped_header_csv})
    with pytest.raises(Exception, match="header does not conform"):
        trips.transform_trips(spark, f"{tmp_path}/in/*.csv", f"{tmp_path}/out")


def test_refresh_overwrites_existing_rows_and_deduplicates_downloads(spark, lake):
    trips.refresh_trips(
        create_input_df(
            spark, "trip_files", [make_download(1, "old", make_trip_file(1))]
        ),
        lake,
    )
    duplicate_downloads = [
        make_download(file_id, "new", make_trip_file(2)) for file_id in (2, 3)
    ]
    assert (
        collect_failed_checks(
            trips.refresh_trips(
                create_input_df(spark, "trip_files", duplicate_downloads), lake
            )
        )
        == []
    )
    assert TRIPS.read_raw(lake).count() == 1
    assert_same_rows(lake.warehouse.read(TRIPS.summary_table), [(day(2), 1, 2.0, 8.0)])
