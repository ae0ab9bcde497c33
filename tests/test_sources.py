"""Tests for reading files and downloads from storage. The corrupt downloads are synthetic."""

import gzip
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallymill.scratch import materialize
from tallymill.sources import csv_files, csv_texts, downloads, packaging, stored_files
from tallymill.sources.tables import read_input
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_download,
    create_input_df,
    write_files,
    write_tables,
    make_zip,
)

TWO_COLUMNS = ("a", "b")


def test_glob_matches_only_visible_top_level_files(spark, tmp_path):
    ignored_paths = [
        "_x.csv",
        "_x=1.csv",
        ".x.csv",
        "x.CSV",
        "x.csv.bak",
        "old/x.csv",
        "day=1/x.csv",
    ]
    input_dir = tmp_path / "raw zone+1"
    write_files(
        input_dir, dict.fromkeys([*ignored_paths, "folder.csv/x.csv"], "a,b\nno,no\n")
    )
    write_files(input_dir, {"one.csv": "a,b\n1,2\n", "two 100%.csv": "b,a\n3, \n"})
    assert_same_rows(
        csv_files.scan_csv(spark, f"{input_dir}/*.csv", TWO_COLUMNS),
        [
            (f"file:{input_dir}/one.csv", "1", "2"),
            (f"file:{input_dir}/two 100%.csv", "3", " "),
        ],
    )


@pytest.mark.parametrize(
    "pattern", ["2024/x.csv.gz", "2024", "20*/*.csv.gz", "2024/*.gz"]
)
def test_scan_csv_reads_gzip_from_file_directory_or_glob(spark, tmp_path, pattern):
    write_files(tmp_path, {"2024/x.csv.gz": gzip.compress(b"a,b\n1,2\n")})
    df = csv_files.scan_csv(spark, f"{tmp_path}/{pattern}", TWO_COLUMNS)
    assert_same_rows(df.drop("file_path"), [("1", "2")])


def test_read_csv_infers_schema(spark, tmp_path):
    write_files(tmp_path, {"[1] 100%.csv": "id;net.price;year\n1;2;2006\n"})
    write_files(tmp_path, {"{2}.csv": "id;net.price;year\n2;2.5;N/A\n"})
    write_files(tmp_path, {"old/larger.csv": "other;names\n" * 100})
    df = csv_files.read_csv(spark, f"{tmp_path}/*.csv", sep=";")
    assert df.dtypes == [("id", "int"), ("net.price", "double"), ("year", "string")]
    assert_same_rows(df, [(1, 2.0, "2006"), (2, 2.5, "N/A")])


def test_column_is_missing_only_if_absent_from_all_headers(spark, tmp_path):
    write_files(
        tmp_path, {"large.csv": "a,x\n" + "c,c\n" * 100, "small.csv": '\n x ," B"\n'}
    )
    csv_files.require_header_columns(spark, f"{tmp_path}/*.csv", ["A", "b"])
    with pytest.raises(csv_files.MissingColumnsError, match="columns c"):
        csv_files.require_header_columns(spark, f"{tmp_path}/*.csv", ["a", "c"])


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    write_files(
        tmp_path,
        {"x/1.csv": "\ufeffB,a\r\n1,2\r\n", "y/2.csv": "c,a\n3,4", "y/3.csv": ""},
    )
    files_df = csv_texts.read_csv_texts(
        spark, [f"{tmp_path}/x/*.csv", f"{tmp_path}/y/*.csv"]
    )
    parsed_df = csv_texts.parse_rows_by_header(files_df, TWO_COLUMNS)
    assert_same_rows(parsed_df.drop("file_path"), [("2", "1"), ("4", None)])


@pytest.mark.parametrize("path", ["../escape.csv", "/absolute.csv", "raw//x.csv"])
def test_restore_rejects_paths_outside_root(spark, tmp_path, path):
    files_df = create_input_df(
        spark, "sales_files", [dict(file_path=path, content="a")]
    )
    with pytest.raises(PythonException, match="does not name a file"):
        stored_files.restore_files(files_df, str(tmp_path / "root"))
    assert not list(tmp_path.rglob("*.csv"))


def test_restore_preserves_exact_bytes(spark, tmp_path):
    contents = {
        "raw/a b.csv": "\ufeffa\r\né",
        "raw/empty.csv": "",
        "notes/plain.gz": "text",
    }
    rows = [dict(file_path=path, content=content) for path, content in contents.items()]
    root = tmp_path / "é root"
    stored_files.restore_files(create_input_df(spark, "sales_files", rows), str(root))
    restored = {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }
    assert restored == {path: content.encode() for path, content in contents.items()}


def test_blocks_split_on_line_boundaries(monkeypatch):
    monkeypatch.setattr(packaging, "BLOCK_BYTES", 7)
    lines = [f"{'é' * (n % 9)},{n}" for n in range(100)]
    content = gzip.compress("\r\n\r\n".join(["a,b", *lines]).encode())
    blocks = list(packaging.data_blocks(packaging.GzippedCsv(TWO_COLUMNS), content))
    assert len(blocks) > 50
    assert "\n".join(blocks).split("\n") == lines


def test_inspecting_corrupt_archive_returns_correct_line_count_or_none():
    archive = make_zip("a,b\n1,2\n3,4\n", "x.csv")
    file_format = packaging.ZippedCsv(TWO_COLUMNS, "x.csv")
    for index in range(len(archive)):
        corrupt_archive = (
            archive[:index] + bytes([archive[index] ^ 0xFF]) + archive[index + 1 :]
        )
        assert packaging.inspect_content(file_format, corrupt_archive)[0] in (None, 2)
        assert packaging.inspect_content(file_format, archive[:index])[0] is None


def test_large_download_is_parsed_by_multiple_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    csv_text = "a,b\n" + "".join(f"{n},{'x' * 100}\n" for n in range(60_000))
    downloads_df = create_input_df(
        spark,
        "trip_files",
        [make_download(1, "large", gzip.compress(csv_text.encode()))],
    )
    parsed_df = downloads.read_current_rows(
        downloads_df, packaging.GzippedCsv(TWO_COLUMNS), lines_per_task=1000
    )
    with_partition_id_df = parsed_df.withColumn("task", F.spark_partition_id())
    totals_df = with_partition_id_df.agg(
        F.count("*"), F.count_distinct("a"), F.count_distinct("task") > 1
    )
    assert_same_rows(totals_df, [(60_000, 60_000, True)])


def test_gzip_is_detected_regardless_of_file_extension(spark, tmp_path):
    write_files(
        tmp_path, {"packed.csv": gzip.compress(b"a,b\n1,2\n"), "plain.gz": "a,b\n3,4\n"}
    )
    downloads_df = downloads.read_download_files(spark, f"{tmp_path}/*")
    assert_same_rows(
        downloads.read_current_rows(downloads_df, packaging.GzippedCsv(TWO_COLUMNS)),
        [("packed.csv", "1", "2"), ("plain.gz", "3", "4")],
    )


def test_download_content_is_never_shuffled(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    contents = [
        ("once", b"a,b\n1,1"),
        ("again", b"a,b\n2,2"),
        ("again", b"a,b\n3,3"),
        ("bad", b""),
    ]
    input_dir = write_tables(
        tmp_path, trip_files=[make_download(n, *c) for n, c in enumerate(contents)]
    )
    downloads_df = read_input(spark, input_dir, "trip_files")
    file_format = packaging.GzippedCsv(TWO_COLUMNS)
    for inspection_df in (
        None,
        materialize(downloads.inspect_downloads(downloads_df, file_format)),
    ):
        parsed_df = downloads.read_current_rows(
            downloads_df, file_format, inspection_df
        )
        assert_same_rows(parsed_df, [("once", "1", "1"), ("again", "3", "3")])
        plan = spark._jvm.PythonSQLUtils.explainString(
            parsed_df._jdf.queryExecution(), "formatted"
        )
        assert not re.search(r"Exchange\nInput.*content", plan)


@pytest.mark.parametrize("held", [2, 1000])
def test_truncated_gzip_trailer_yields_no_blocks(monkeypatch, held):
    monkeypatch.setattr(packaging, "BLOCK_BYTES", 7)
    monkeypatch.setattr(packaging, "MAX_HELD_BLOCKS", held)
    content = gzip.compress(b"a,b\n" + b"1,2\n" * 50)
    file_format = packaging.GzippedCsv(TWO_COLUMNS)
    assert "\n".join(packaging.intact_blocks(file_format, content)).count("1,2") == 50
    assert list(packaging.intact_blocks(file_format, content[:-1])) == []


def test_control_characters_wide_lines_and_repeated_headers_are_parsed_as_data(
    spark, tmp_path
):
    wide_line = ",".join(map(str, range(21_000)))
    write_files(
        tmp_path,
        {"x.csv": f"\ufeff \r\na,b\r\n\x1a\n{wide_line}\n\t\na,b\r\n\uffff,c\rd"},
    )
    assert_same_rows(
        csv_files.scan_csv(spark, f"{tmp_path}/*.csv", TWO_COLUMNS).drop("file_path"),
        [("\x1a", None), ("0", "1"), ("a", "b"), ("\uffff", "c\rd")],
    )


def test_only_headers_are_skipped_across_file_splits_and_arrow_batches(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    row_counts = [0, 1, 2, 3, 4, 5, 6, 400]
    write_files(tmp_path, {f"{n}.csv": "a,b\n" + f"{n},x\n" * n for n in row_counts})
    df = csv_files.scan_csv(spark, f"{tmp_path}/*.csv", TWO_COLUMNS).filter("a != 'a'")
    assert_same_rows(df.groupBy("a").count(), [(str(n), n) for n in row_counts[1:]])
