"""Tests for the physical plan properties that let queries scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.catalog import QUERIES
from tallymill.plans.sales import queries as sales
from tallymill.plans.trips import queries as trips

BATCH_QUERIES = [name for name in QUERIES if not name.startswith("stream_")]
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        sales.stage_sales,
        sales.check_not_null,
        sales.regional_sum_mismatches,
        trips.stage_trips,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, query
):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query",
    [
        sales.yearly_sales_summary,
        sales.genre_sales,
        sales.check_unique,
        trips.daily_trip_summary,
    ],
)
def test_summaries_scan_once_and_shuffle_only_partial_aggregates(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("ReadSchema") == plan.count("hashpartitioning") == 1
    assert "partial_" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(sales.yearly_count(spark, sample_dir))
    assert "ReadSchema: struct<name:string,platform:string,year:string>" in plan
    assert "IsNotNull(name), IsNotNull(platform)" in plan
    assert "GreaterThan(passenger_count,0)" in plan_of(
        trips.daily_trip_summary(spark, sample_dir)
    )


def test_top_titles_apply_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        sales.top_titles_per_year(spark, sample_dir)
    )


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_avoid_cross_joins_and_stay_within_jit_limit(
    spark, awkward_dir, plan_of, configure, monkeypatch, name
):
    # Disable AQE because adaptive plans only expose their generated code after execution.
    configure("spark.sql.adaptive.enabled", "false")
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    captured_dfs.append(QUERIES[name](spark, awkward_dir))
    for df in captured_dfs:
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", plan_of(df, "simple")
        )
        method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(df, "codegen"))
        assert all(
            0 < int(size) <= JIT_LIMIT_BYTES for size in method_sizes
        ), method_sizes
