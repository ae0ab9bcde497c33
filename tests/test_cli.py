"""Tests for CLI argument parsing, exit codes and job dispatch."""

import re
import subprocess
import sys
from pathlib import Path

import pytest

from tallymill.catalog import QUERIES
from tallymill.cli import main
from tests.support.faults import list_data_files
from tests.support.tables import (
    SALES_HEADER,
    TRIP_HEADER,
    make_csv,
    write_files,
    make_zip,
)

VALID_SALES_LINE = "1,Alpha,P1,2006,Sports,Acme,1,1,1,1,4"
VALID_TRIP_LINE = "1,2024-03-01 10:00:00,2024-03-01 10:10:00,1,2,1,2.0,8.0,10.0"

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*arguments):
    return main([str(argument) for argument in arguments])


@pytest.mark.parametrize("job", ["sales-transform", "trips-transform"])
@pytest.mark.parametrize("arguments", [[], ["in"], ["in", "out", "extra"]])
def test_transform_requires_exactly_two_paths(capsys, job, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run_cli(job, *arguments)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_package_runs_as_a_module():
    command = [sys.executable, "-m", "tallymill"]
    project_root = Path(__file__).parents[1]
    process = subprocess.run(command, cwd=project_root, capture_output=True, timeout=60)
    assert process.returncode == 2
    assert b"usage: tallymill" in process.stderr


@pytest.mark.parametrize(
    ("feed", "content", "status"),
    [
        ("sales", make_zip(make_csv(VALID_SALES_LINE)), 0),
        ("sales", make_zip(make_csv(VALID_SALES_LINE, VALID_SALES_LINE)), 1),
        ("trips", make_csv(VALID_TRIP_LINE, header=TRIP_HEADER), 0),
        ("trips", make_csv(VALID_TRIP_LINE.replace("8.0", ""), header=TRIP_HEADER), 1),
    ],
    ids=["good sales", "repeated rank", "good trips", "missing fare"],
)
def test_failed_check_fails_run_but_keeps_outputs(
    spark, tmp_path, feed, content, status
):
    write_files(tmp_path, {"downloads/file": content})
    assert (
        run_cli(f"{feed}-refresh", tmp_path / "downloads/*", tmp_path, "--files")
        == status
    )
    assert spark.table(f"{tmp_path.name}.{feed}_summary").count() == 1
    assert run_cli(f"{feed}-models", tmp_path) == status


@pytest.mark.parametrize(
    ("feed", "content"),
    [
        ("sales", make_zip(make_csv(VALID_SALES_LINE))),
        ("trips", make_csv(VALID_TRIP_LINE, header=TRIP_HEADER)),
    ],
    ids=["sales", "trips"],
)
def test_run_without_readable_downloads_preserves_existing_data(
    spark, tmp_path, feed, content
):
    def list_layer_files():
        return [
            list_data_files(tmp_path / layer)
            for layer in ("raw", "processed", "warehouse")
        ]

    write_files(
        tmp_path, {"in/good": content, "in/broken": "<html>Made-up error page</html>"}
    )
    assert run_cli(f"{feed}-refresh", tmp_path / "in/*", tmp_path, "--files") == 0
    files_before = list_layer_files()
    for job, pattern in [
        ("refresh", "in/*.typo"),
        ("ingest", "in/*.typo"),
        ("refresh", "in/b*"),
    ]:
        assert run_cli(f"{feed}-{job}", tmp_path / pattern, tmp_path, "--files") == 1
    assert (
        list_layer_files() == files_before
        and spark.table(f"{tmp_path.name}.{feed}").count() == 1
    )
    assert (
        spark.read.parquet(f"{tmp_path}/reports/downloads").first().file_name
        == "broken"
    )

    assert (
        run_cli(
            f"{feed}-refresh", tmp_path / "in/b*", tmp_path, "--files", "--allow-empty"
        )
        == 0
    )
    assert spark.table(f"{tmp_path.name}.{feed}").count() == 0
    for table in spark.catalog.listTables(tmp_path.name):
        columns = spark.catalog.listColumns(f"{tmp_path.name}.{table.name}")
        assert table.description and all(column.description for column in columns)


def test_reordered_columns_are_reported(tmp_path, caplog):
    write_files(tmp_path, {"in/usual.csv": make_csv(VALID_SALES_LINE)})
    assert run_cli("sales-transform", tmp_path / "in/*.csv", tmp_path / "out") == 0
    assert "reorder the columns" not in caplog.text
    swapped_header = SALES_HEADER.replace("NA_Sales,EU_Sales", "EU_Sales,NA_Sales")
    write_files(
        tmp_path, {"in/swapped.csv": make_csv(VALID_SALES_LINE, header=swapped_header)}
    )
    assert run_cli("sales-transform", tmp_path / "in/*.csv", tmp_path / "out") == 0
    assert "swapped.csv, reorder the columns" in caplog.text


def test_csv_load_infers_schema(spark, tmp_path):
    lines = "1,2024-03-10 02:30:00,2024-03-01 10:00:00,", "5000000000,,7,x"
    write_files(
        tmp_path, {"in/a.csv": make_csv(*lines, header="line,file_path,mixed,")}
    )
    assert run_cli("csv-load", tmp_path / "in/*.csv", tmp_path / "out") == 0
    loaded_df = spark.read.parquet(str(tmp_path / "out"))
    types = {
        "line": "bigint",
        "file_path": "timestamp_ntz",
        "mixed": "string",
        "_c3": "string",
    }
    assert dict(loaded_df.dtypes) == types
    assert str(min(loaded_df.collect()).file_path) == "2024-03-10 02:30:00"


def test_failed_stage_fails_the_run(tmp_path):
    assert run_cli("sales-transform", tmp_path / "missing/*.csv", tmp_path / "out") == 1
    assert run_cli("sales-models", tmp_path) == 1


def test_stages_can_run_as_separate_jobs(spark, tmp_path, capsys):
    write_files(tmp_path, {"downloads/a.zip": make_zip(make_csv(VALID_SALES_LINE))})
    lake_args = tmp_path, "--database", "games"
    assert run_cli("sales-ingest", tmp_path / "downloads", *lake_args, "--files") == 0
    assert (
        run_cli(
            "sales-transform", capsys.readouterr().out.strip(), tmp_path / "processed"
        )
        == 0
    )
    assert run_cli("sales-load", tmp_path / "processed/cleaned", *lake_args) == 0
    assert run_cli("sales-models", *lake_args) == 0
    assert (
        run_cli("sales-load", tmp_path / "processed/cleaned", *lake_args, "--append")
        == 0
    )
    assert spark.table("games.sales_staging").count() == 2


@pytest.mark.parametrize(
    ("job", "table", "options", "status"),
    [
        (
            "sales-refresh",
            "sales_archives",
            ["--run-id", "1", "--stop-after", "raw"],
            0,
        ),
        ("sales-daily", "title_snapshots", ["--date", "2024-03-03"], 0),
        ("sales-daily", "title_snapshots", [], 1),
        ("sales-publish", "title_snapshots", [], 1),
        ("sales-quarantine", "title_sales", [], 0),
        ("sales-merge", "title_snapshots", [], 0),
        ("sales-history", "title_snapshots", [], 0),
        ("trips-dedup", "taxi_trips", [], 0),
        ("trips-incremental", "taxi_trips", [], 0),
        ("stream-sales-summary", "title_sales", ["--max-files", "1"], 0),
        ("stream-sales-titles", "title_snapshots", [], 0),
        ("stream-sales-checks", "title_snapshots", [], 0),
        ("stream-trips-summary", "taxi_trips", [], 0),
        ("stream-trips-dedup", "taxi_trips", [], 0),
        ("stream-trips-demand", "taxi_trips", [], 0),
    ],
)
def test_table_input_jobs_write_output(
    awkward_dir, tmp_path, job, table, options, status
):
    write_files(
        tmp_path,
        {"in/rows.parquet": Path(awkward_dir, f"{table}.parquet").read_bytes()},
    )
    assert run_cli(job, tmp_path / "in", tmp_path, *options) == status
    assert list_data_files(tmp_path)


@pytest.mark.parametrize(
    "job", ["sales-by-header", "sales-compact", "stream-sales-files"]
)
def test_file_input_jobs_write_output(tmp_path, job):
    write_files(tmp_path, {"in/a.csv": make_csv(VALID_SALES_LINE)})
    assert run_cli(job, tmp_path / "in/*.csv", tmp_path / "out") == 0
    assert list_data_files(tmp_path / "out")


def test_query_command_prints_or_writes_results(spark, sample_dir, tmp_path, capsys):
    assert run_cli("query", "yearly_sales_summary", sample_dir) == 0
    assert "avg_global_sales" in capsys.readouterr().out
    assert (
        run_cli("query", "check_suite", sample_dir, "--output", tmp_path / "report")
        == 0
    )
    assert (
        run_cli("query", "yearly_count", sample_dir, "--output", tmp_path / "report")
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 7


def test_documented_queries_match_catalog():
    listing = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", listing, re.MULTILINE)) == sorted(
        QUERIES
    )
