"""Tests for the sales jobs, using a small synthetic CSV with hand-calculated expected results."""

import pytest

from tallymill.jobs import sales
from tallymill.jobs.feed import Feed
from tallymill.jobs.sales import SALES
from tallymill.jobs.stages import Run
from tallymill.operators.checks import collect_failed_checks
from tallymill.plans.sales.models import clean_sales, stage_sales
from tallymill.sinks.folders import read_parquet
from tallymill.sources.csv_files import MissingColumnsError
from tallymill.sources.tables import read_input
from tests.support.compare import assert_same_rows
from tests.support.faults import (
    list_data_files,
    inject_call_failures,
    reopen_with_empty_catalog,
)
from tests.support.tables import (
    make_download,
    create_input_df,
    make_csv,
    make_sales_row,
    write_files,
    make_zip,
)

SALES_CSV = make_csv(
    "1,Alpha,P1,2006,Sports,Acme,4.0,2.0,1.0,0.5,7.5",
    "2,Alpha,P2,2006,Sports,Acme,2.0,1.0,0.5,0.25,3.75",
    '3,"Beta, Part II",P1,2007,Racing,N/A,1.0,0.5,,0.25,2.0',
    "4,Gamma,P1,N/A,Racing,Acme,9,9,9,9,36",
    "5,,P1,2007,Racing,Acme,9,9,9,9,36",
    "6,Delta,,2007,Racing,Acme,9,9,9,9,36",
    "7,Epsilon,2600,2007.0,,Acme,0.5,0.25,0.25,0,1.0",
    "7,Zeta,P2,2007,Racing,Acme,oops,0.5,,0.25,",
    ",Eta,P2,2008,Puzzle,,0.25,0,0,0,",
)
EXPECTED_GENRE_SALES = [
    ("Sports", 6.0, 3.0, 1.5, 0.75, 11.25),
    ("Racing", 1.0, 1.0, None, 0.5, 2.0),
    ("Puzzle", 0.25, 0.0, 0.0, 0.0, None),
    (None, 0.5, 0.25, 0.25, 0.0, 1.0),
]
EXPECTED_YEARLY_SUMMARY = [
    (2006, 2, 11.25, 5.625, 6.0, 3.0, 1.5, 0.75),
    (2007, 3, 3.0, 1.5, 1.5, 1.25, 0.25, 0.5),
    (2008, 1, None, None, 0.25, 0.0, 0.0, 0.0),
]
EXPECTED_CHECK_FAILURES = [
    ("staging", "rank", "not_null", 1, False),
    ("staging", "rank", "unique", 1, False),
    ("staging", "global_sales", "not_null", 2, False),
]
EXPECTED_LAYER_TOTALS = [
    ("raw", 9, 122.25),
    *[(layer, 6, 14.25) for layer in ("cleaned", "warehouse", "staging")],
    ("genre_sales", 4, 14.25),
    ("summary", 3, 14.25),
]
OTHER_SALES_CSV = make_csv("1,Omega,P9,1999,Party,Acme,1,1,1,1,4")


def create_archives_df(spark, csv_text):
    downloads = [
        make_download(1, "sheet.zip", make_zip(csv_text)),
        make_download(2, "cut.zip", b"PK"),
    ]
    return create_input_df(spark, "sales_archives", downloads)


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_sales(read_input(spark, awkward_dir, "title_sales"))
    assert clean_sales(cleaned_df).dtypes == cleaned_df.dtypes
    assert_same_rows(clean_sales(cleaned_df), cleaned_df, tolerance=0)


def test_staging_drops_rows_with_null_required_columns(spark):
    rows = [
        make_sales_row(),
        make_sales_row(name=None),
        make_sales_row(platform=None),
        make_sales_row(year=None),
    ]
    assert stage_sales(create_input_df(spark, "title_sales", rows)).count() == 1


def test_transform_overwrites_both_outputs(spark, tmp_path):
    write_files(tmp_path, {"old/a.csv": OTHER_SALES_CSV, "new/a.csv": SALES_CSV})
    sales.transform_sales(spark, f"{tmp_path}/old/*.csv", f"{tmp_path}/out")
    sales.transform_sales(spark, f"{tmp_path}/new/*.csv", f"{tmp_path}/out//")
    assert_same_rows(
        read_parquet(spark, f"{tmp_path}/out/genre_sales"), EXPECTED_GENRE_SALES
    )
    assert read_parquet(spark, f"{tmp_path}/out/cleaned").count() == 6


def test_header_only_input_gives_empty_outputs(spark, tmp_path):
    write_files(tmp_path, {"a.csv": make_csv()})
    assert sales.transform_sales(
        spark, f"{tmp_path}/a.csv", f"{tmp_path}/out"
    ).isEmpty()
    assert read_parquet(spark, f"{tmp_path}/out/cleaned").isEmpty()


@pytest.mark.parametrize("content", [SALES_CSV.replace("Year", "Released"), ""])
def test_missing_year_column_raises_and_preserves_output(spark, tmp_path, content):
    write_files(tmp_path, {"good.csv": SALES_CSV, "bad.csv": content})
    sales.transform_sales(spark, f"{tmp_path}/good.csv", f"{tmp_path}/out")
    original_files = list_data_files(tmp_path / "out")
    with pytest.raises(MissingColumnsError, match="Year"):
        sales.transform_sales(spark, f"{tmp_path}/bad.csv", f"{tmp_path}/out")
    assert list_data_files(tmp_path / "out") == original_files


def test_refresh_overwrites_every_layer_and_publishes_despite_failed_checks(
    spark, lake, caplog
):
    assert (
        collect_failed_checks(
            sales.refresh_sales(create_archives_df(spark, OTHER_SALES_CSV), lake)
        )
        == []
    )
    report_df = sales.refresh_sales(create_archives_df(spark, SALES_CSV), lake)

    assert report_df.count() == 7
    assert_same_rows(collect_failed_checks(report_df), EXPECTED_CHECK_FAILURES)
    assert_same_rows(
        spark.table(f"{lake.database}.sales_summary"), EXPECTED_YEARLY_SUMMARY
    )
    assert_same_rows(sales.reconcile_layers(lake), EXPECTED_LAYER_TOTALS)
    unreadable_df = read_parquet(spark, lake.download_report).filter(
        "problem IS NOT NULL"
    )
    assert_same_rows(unreadable_df.select("file_name"), [("cut.zip",)])
    assert "1 downloads are unreadable" in caplog.text


@pytest.mark.parametrize(
    "stop", ["raw", "cleaned", "genre_sales", "warehouse", "models"]
)
def test_restart_in_new_session_skips_completed_stages(spark, lake, stop):
    archives_df = create_archives_df(spark, SALES_CSV)
    report_df = sales.refresh_sales(archives_df, lake, Run("day=1", stop_after=stop))
    assert (report_df is not None) == (stop == "models")
    files_before_restart = list_data_files(lake.root)

    lake = reopen_with_empty_catalog(lake)
    assert_same_rows(
        collect_failed_checks(sales.refresh_sales(archives_df, lake, Run("day=1"))),
        EXPECTED_CHECK_FAILURES,
    )
    assert set(files_before_restart) <= set(list_data_files(lake.root))
    assert_same_rows(
        spark.table(f"{lake.database}.sales_summary"), EXPECTED_YEARLY_SUMMARY
    )
    assert_same_rows(sales.reconcile_layers(lake), EXPECTED_LAYER_TOTALS)


def test_restart_reruns_stage_overwritten_by_another_run(spark, lake):
    sales.refresh_sales(
        create_archives_df(spark, SALES_CSV), lake, Run("first", stop_after="cleaned")
    )
    sales.refresh_sales(
        create_archives_df(spark, OTHER_SALES_CSV),
        lake,
        Run("second", stop_after="raw"),
    )
    sales.refresh_sales(create_archives_df(spark, SALES_CSV), lake, Run("first"))
    assert_same_rows(sales.reconcile_layers(lake), EXPECTED_LAYER_TOTALS)


def test_failed_stage_is_retried_exactly_once(spark, lake, monkeypatch):
    archives_df = create_archives_df(spark, SALES_CSV)
    run = Run()
    load_calls = inject_call_failures(monkeypatch, Feed, "load", numbers={1, 2, 3})
    with pytest.raises(OSError, match="planted"):
        sales.refresh_sales(archives_df, lake, run)
    assert len(load_calls) == 2
    assert not lake.warehouse.has(SALES.summary_table)

    sales.refresh_sales(archives_df, lake, run)
    assert len(load_calls) == 4
    assert_same_rows(sales.reconcile_layers(lake), EXPECTED_LAYER_TOTALS)


def test_unknown_stage_raises_before_writing(spark, lake):
    with pytest.raises(ValueError, match="choose from"):
        sales.refresh_sales(
            create_archives_df(spark, SALES_CSV), lake, Run(stop_after="clean")
        )
    assert list_data_files(lake.root) == []


def test_quarantined_and_cleaned_counts_sum_to_input_count(
    spark, awkward_dir, tmp_path
):
    raw_df = read_input(spark, awkward_dir, "title_sales")
    quarantined_count = sales.quarantine_sales(raw_df, str(tmp_path)).count()
    assert (
        quarantined_count + read_parquet(spark, f"{tmp_path}/cleaned").count()
        == raw_df.count()
    )


def test_compaction_partitions_by_year_and_removes_stale_partitions(spark, tmp_path):
    write_files(
        tmp_path,
        {"old/a.csv": OTHER_SALES_CSV, "new/a.csv": SALES_CSV, "new/b.csv": SALES_CSV},
    )
    sales.compact_sales(spark, f"{tmp_path}/old/*.csv", f"{tmp_path}/out")
    inventory_df = sales.compact_sales(
        spark, f"{tmp_path}/new/*.csv", f"{tmp_path}/out"
    )
    expected = [(2006, 4, 2, 22.5, 1), (2007, 6, 2, 6.0, 1), (2008, 2, 2, None, 1)]
    assert_same_rows(inventory_df, expected)
    partition_dirs = [path.parent.name for path in list_data_files(tmp_path / "out")]
    assert partition_dirs == ["Year=2006", "Year=2007", "Year=2008"]
