"""Tests comparing each SQL-expressible query with its reference SQL run in DuckDB."""

import pytest

from tallymill.jobs import queries as jobs
from tallymill.plans.sales import queries as sales
from tallymill.plans.trips import queries as trips
from tallymill.statements import expand_includes, load_statement
from tallymill.streaming import queries as streams
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    sales.cast_int_lenient: "sales_with_integer_year",
    sales.cast_float_lenient: "sales_with_float_figures",
    sales.filter_required: "sales_with_required_fields",
    sales.clean_sales: "cleaned_sales",
    sales.project_rename: "cleaned_sales_in_lower_case",
    sales.cast_bigint: "cleaned_sales_with_bigints",
    sales.cast_double: "cleaned_sales_with_doubles",
    sales.stage_sales: "staged_sales",
    sales.genre_sales: "genre_sales",
    sales.yearly_count: "yearly_count",
    sales.yearly_sums: "yearly_sums",
    sales.yearly_avg: "yearly_avg",
    sales.order_by_year: "sales_timeline",
    sales.yearly_sales_summary: "yearly_sales_summary",
    sales.check_not_null: "null_violations",
    sales.check_unique: "repeated_ranks",
    sales.check_suite: "sales_check_report",
    sales.sales_cast_losses: "sales_cast_losses",
    sales.sales_column_profile: "sales_column_profile",
    sales.regional_sum_mismatches: "regional_sum_mismatches",
    sales.rank_order_audit: "rank_order_audit",
    sales.yearly_distinct_titles: "yearly_distinct_titles",
    sales.sales_cube: "sales_cube",
    sales.genre_region_shares: "genre_region_shares",
    sales.top_titles_per_year: "top_titles_per_year",
    sales.publisher_market_share: "publisher_market_share",
    sales.genre_yearly_growth: "genre_yearly_growth",
    sales.platform_lifecycle: "platform_lifecycle",
    sales.platform_overlap: "platform_overlap",
    sales.yearly_sales_distribution: "yearly_sales_distribution",
    sales.publisher_spelling_groups: "publisher_spelling_groups",
    sales.snapshot_delivery_report: "snapshot_delivery_report",
    sales.snapshot_diff: "snapshot_diff",
    sales.yearly_summary_restatements: "yearly_summary_restatements",
    trips.filter_positive: "records_with_passengers",
    trips.parse_date: "records_with_dates",
    trips.stage_trips: "staged_trips",
    trips.daily_trip_summary: "daily_trip_summary",
    trips.trip_plausibility_report: "trip_plausibility_report",
    trips.trip_lateness_report: "trip_lateness_report",
    trips.trip_refund_reconciliation: "trip_refund_reconciliation",
    trips.trip_daily_trend: "trip_daily_trend",
    trips.trip_route_summary: "trip_route_summary",
    trips.trip_peak_concurrency: "trip_peak_concurrency",
    jobs.csv_scan_glob: "raw_file_rows",
    jobs.csv_scan_infer: "inferred_types",
    jobs.csv_header_drift: "header_drift",
    jobs.csv_load_by_header: "cleaned_rows_by_header",
    jobs.raw_zone_land: "sheet_as_text",
    jobs.parquet_scan_glob: "cleaned_sales",
    jobs.table_scan: "cleaned_sales",
    jobs.model_view: "staged_sales",
    jobs.sales_transform_job: "file_genre_sales",
    jobs.sales_models_job: "sales_check_report",
    jobs.sales_quarantine: "quarantined_sales",
    jobs.sales_daily_refresh: "newest_yearly_summary",
    jobs.sales_gated_publish: "publication_report",
    jobs.snapshot_upsert: "merged_titles",
    jobs.title_history: "title_history",
    jobs.trip_models_job: "trip_check_report",
    jobs.trip_incremental_load: "batched_trip_summary",
    jobs.trip_dedup: "first_arrivals",
    streams.stream_sales_ingest: "cleaned_file_rows",
    streams.stream_yearly_summary: "yearly_sales_summary",
    streams.stream_snapshot_upsert: "current_titles",
    streams.stream_sales_checks: "daily_violations",
    streams.stream_daily_trip_summary: "daily_trip_summary",
    streams.stream_zone_demand: "zone_demand",
}


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, data_dir
):
    expected_sql = """
        SELECT Year AS year, count(*) AS row_count, count(DISTINCT file_path) AS source_files,
            sum(Global_Sales) AS total_global_sales, 1::BIGINT AS stored_files
        FROM ${cleaned_file_rows} GROUP BY Year
    """
    partition_stats_df = jobs.sales_partitioned_compaction(spark, data_dir)
    assert_matches_sql(partition_stats_df, expand_includes(expected_sql), data_dir)


def test_streaming_deduplication_emits_one_record_per_trip(spark, data_dir):
    deduped_df = streams.stream_trip_dedup(spark, data_dir)
    distinct_sql = "SELECT DISTINCT * EXCLUDE (record_id, received_at) FROM ${records_with_passengers}"
    assert_matches_sql(
        deduped_df.drop("record_id"), expand_includes(distinct_sql), data_dir
    )
    ids = [row.record_id for row in deduped_df.collect()]
    records_sql = (
        f"SELECT * EXCLUDE (received_at) FROM taxi_trips WHERE record_id IN {ids}"
    )
    assert_matches_sql(deduped_df, records_sql, data_dir)
