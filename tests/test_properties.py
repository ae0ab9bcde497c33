"""Property-based tests that check invariants on generated inputs."""

import gzip
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.functions.casts import lenient_int
from tallymill.plans.sales import models
from tallymill.sinks.folders import write_raw_with_file_name, read_raw_with_file_name
from tallymill.sources.csv_files import scan_csv
from tallymill.sources.csv_texts import read_csv_texts, parse_rows_by_header
from tallymill.sources.downloads import read_current_rows
from tallymill.sources.packaging import GzippedCsv
from tallymill.sources.tables import create_literal_df, read_input
from tests.support.compare import assert_same_rows
from tests.support.tables import make_download, create_input_df, write_files

COLUMNS = ("a", "b", "c")
CONTROL_ONLY_PATTERN = r"[ \t]*[\x00\x1f][\x00- ]*"

# Each example is a whole table because Spark's per-job overhead far exceeds its per-row cost.
spark_example_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
values = st.text(" \t,\"'#a\xe9\x00\x1f\x85\u2028\ufeff\uffff\U0001f3b2", max_size=5)
records = st.lists(st.tuples(values, st.booleans()), min_size=1, max_size=5)


def csv_line(record):
    return ",".join(
        '"' + value.replace('"', '\\"') + '"' if quoted or {*value} & {*',"'} else value
        for value, quoted in record
    )


@spark_example_settings
@given(st.lists(st.text("0129.+- \te\x1f", max_size=6), min_size=300, max_size=400))
def test_lenient_int_truncates_only_plain_decimals(spark, texts):
    def parse_expected(text):
        match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text.strip(" \t"))
        return int(Decimal(match[0])) if match else None

    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    assert_same_rows(
        df.select("*", lenient_int("text")), [(t, parse_expected(t)) for t in texts]
    )


@spark_example_settings
@given(st.lists(records, min_size=60, max_size=80), st.sampled_from(["\n", "\r\n"]))
def test_all_csv_readers_round_trip_values(spark, tmp_path_factory, rows, line_ending):
    # The readers disagree on whether a line containing only control characters is blank.
    rows = [
        record
        for record in rows
        if not re.fullmatch(CONTROL_ONLY_PATTERN, csv_line(record))
    ]
    text = line_ending.join(["a,b,c", *map(csv_line, rows)])
    expected = [
        tuple(value or None for value, _ in [*record, *[("", False)] * 2][:3])
        for record in rows
        if csv_line(record).strip(" \t")
    ]
    csv_dir = tmp_path_factory.mktemp("csv")
    write_files(csv_dir, {"x.csv": text})
    downloads_df = create_input_df(
        spark, "trip_files", [make_download(1, "x", gzip.compress(text.encode()))]
    )
    extracted_df = read_current_rows(downloads_df, GzippedCsv(COLUMNS))
    for df in [
        parse_rows_by_header(read_csv_texts(spark, [f"{csv_dir}/x.csv"]), COLUMNS),
        extracted_df,
        read_raw_with_file_name(
            spark, write_raw_with_file_name(extracted_df, f"{csv_dir}/raw"), COLUMNS
        ),
        scan_csv(spark, f"{csv_dir}/x.csv", COLUMNS),
    ]:
        assert_same_rows(df.select(*COLUMNS), expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_genre_and_yearly_totals_reconcile_with_source(spark, sample_dir, partitions):
    source_df = read_input(spark, sample_dir, "title_sales")
    cleaned_df = models.clean_sales(source_df.repartition(partitions))
    num_games, total_sales = (
        models.clean_sales(source_df).agg(F.count("*"), F.sum("Global_Sales")).first()
    )
    yearly_df = models.yearly_summary(models.stage_sales(cleaned_df))
    assert_same_rows(
        yearly_df.agg(F.sum("num_games"), F.sum("total_global_sales")),
        [(num_games, total_sales)],
    )
    assert_same_rows(
        models.genre_sales(cleaned_df).agg(F.sum("Total_Global_Sales")),
        [(total_sales,)],
    )
