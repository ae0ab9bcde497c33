"""Queries that run the sales models, audits and reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.casts import lenient_float, lenient_int
from tallymill.operators.checks import find_duplicate_keys, null_violations, run_checks
from tallymill.operators.cleaning import cast_columns, project, drop_null_rows
from tallymill.operators.profiling import find_frequent_values, profile_columns
from tallymill.operators.sampling import row_position_hash, stratified_sample
from tallymill.operators.summaries import summarize
from tallymill.plans.sales import audits, daily, matching, models, reports
from tallymill.sources.tables import read_input


def cast_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw year column to an integer. Invalid values become null."""
    return _read_sales(spark, data_dir).withColumn("year", lenient_int("year"))


def cast_float_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five raw sales columns to floats. Invalid values become null."""
    casts = {column: lenient_float(column) for column in models.SALES_COLUMNS}
    return _read_sales(spark, data_dir).withColumns(casts)


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw rows with a non-null name, platform and year."""
    return drop_null_rows(_read_sales(spark, data_dir), models.SALES_STAGING.required)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast year and sales leniently, then drop rows with a null name, platform or year."""
    return models.clean_sales(_read_sales(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven cleaned columns and rename them to lowercase."""
    return project(clean_sales(spark, data_dir), models.SALES_STAGING.sources)


def cast_bigint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the cleaned rank and year columns to 64-bit integers."""
    return cast_columns(
        clean_sales(spark, data_dir), {"Rank": "bigint", "Year": "bigint"}
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the cleaned sales columns to doubles. Rounding error from the float cast remains."""
    return cast_columns(
        clean_sales(spark, data_dir),
        dict.fromkeys(models.SOURCE_SALES_COLUMNS, "double"),
    )


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model: eleven lowercase columns with 64-bit numeric types."""
    return models.stage_sales(clean_sales(spark, data_dir))


def genre_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five cleaned sales columns by genre."""
    return models.genre_sales(clean_sales(spark, data_dir))


def yearly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows per year."""
    return summarize(stage_sales(spark, data_dir), ["year"], count="num_games")


def yearly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five sales columns by year."""
    sums = {f"total_{column}": column for column in models.SALES_COLUMNS}
    return summarize(stage_sales(spark, data_dir), ["year"], sums=sums)


def yearly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average global sales by year, ignoring nulls."""
    means = {"avg_global_sales": "global_sales"}
    return summarize(stage_sales(spark, data_dir), ["year"], means=means)


def order_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly release counts and global sales, sorted by year ascending."""
    staged = stage_sales(spark, data_dir)
    sums = {"total_global_sales": "global_sales"}
    return summarize(staged, ["year"], count="num_games", sums=sums, ordered=True)


def yearly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate release counts and sales by year."""
    return models.yearly_summary(stage_sales(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged rows that fail a not-null check so they can be corrected."""
    return null_violations(stage_sales(spark, data_dir), models.NOT_NULL_COLUMNS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ranks in the staging model."""
    return find_duplicate_keys(stage_sales(spark, data_dir), "rank")


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven sales data quality checks without publishing any tables."""
    staged = stage_sales(spark, data_dir)
    tables = {"staging": staged, "summary": models.yearly_summary(staged)}
    return run_checks(tables, models.SALES_CHECKS)


def sales_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw value that the lenient casts convert to null."""
    return audits.count_cast_failures(_read_sales(spark, data_dir))


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column to help choose data quality checks."""
    return profile_columns(_read_sales(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values (1% threshold) in raw string columns to detect placeholders and skew."""
    columns = ["name", "platform", "year", "genre", "publisher"]
    return find_frequent_values(_read_sales(spark, data_dir), columns)


def regional_sum_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose regional sales don't add up to their global sales."""
    return audits.find_regional_mismatches(stage_sales(spark, data_dir))


def rank_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each row's source rank is from its rank by global sales."""
    return audits.compute_rank_displacement(stage_sales(spark, data_dir))


def yearly_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles, new titles, platforms and publishers per year."""
    return reports.count_distinct_titles(stage_sales(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct titles each publisher has, per year and overall."""
    return reports.estimate_distinct_titles(stage_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the summary for every combination of year, genre and platform."""
    return reports.build_summary_cube(stage_sales(spark, data_dir))


def genre_region_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales by genre and region, with shares of the region and genre totals."""
    return reports.compute_region_shares(stage_sales(spark, data_dir))


def top_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each year's ten best-selling titles, with sales summed across platforms."""
    return reports.get_top_titles(stage_sales(spark, data_dir))


def publisher_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publisher market share and market concentration per year."""
    return reports.compute_market_share(stage_sales(spark, data_dir))


def genre_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's year-over-year sales growth by release year."""
    return reports.compute_genre_growth(stage_sales(spark, data_dir))


def platform_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start, median, peak and end years of each platform's lifecycle."""
    return reports.platform_lifecycle(stage_sales(spark, data_dir))


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles shared by each pair of platforms."""
    return reports.platform_overlap(stage_sales(spark, data_dir))


def yearly_sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sales quantiles and the top decile's share of sales per year."""
    return reports.compute_sales_distribution(stage_sales(spark, data_dir))


def sales_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample that covers every (year, genre) stratum."""
    hashed = _read_sales(spark, data_dir).withColumn("draw", row_position_hash())
    staged = models.stage_sales(models.clean_sales(hashed), keep=["draw"])
    return stratified_sample(staged, ["year", "genre"], "draw", one_in=100)


def publisher_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants to a canonical publisher name so sales are not split across them."""
    return matching.canonicalize_publishers(_read_sales(spark, data_dir))


def title_series_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sequels, editions and spelling variants into series, and sum their sales."""
    return matching.aggregate_series_sales(stage_sales(spark, data_dir))


def snapshot_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or late daily snapshots to identify incomplete refreshes."""
    return daily.audit_deliveries(read_input(spark, data_dir, "title_snapshots"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows added, removed or changed between consecutive daily snapshots."""
    raw = read_input(spark, data_dir, "title_snapshots")
    return daily.SALES_SNAPSHOT_SPEC.diff(
        daily.stage_snapshots(raw), daily.SALES_SNAPSHOT_SPEC.dates(raw)
    )


def yearly_summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the yearly summary rows restated by each daily refresh."""
    raw = read_input(spark, data_dir, "title_snapshots")
    return daily.find_restatements(
        daily.stage_snapshots(raw), daily.SALES_SNAPSHOT_SPEC.dates(raw)
    )


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "title_sales")
