"""Reports on the staged sales data.

Each report aggregates first. Window functions then run only over low-cardinality dimensions (year,
genre, platform); titles, publishers and sales values are never shuffled into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.casts import finite_or_null, is_finite
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import (
    ceil_div,
    magnitude_bands,
    running_totals,
    value_at,
)
from tallymill.operators.summaries import stable_max_by
from tallymill.plans.sales.models import SALES_COLUMNS, REGIONS, SUMMARY_MEASURES
from tallymill.scratch import materialize

# 2 ** 14 registers give a standard error of 0.8 percent. Small groups use far less memory.
_HLL_LG_CONFIG_K = 14


def count_distinct_titles(staged: DataFrame) -> DataFrame:
    """Count rows and exact distinct titles, new titles, platforms and publishers per year.

    A title is new in the first year it appears. Collecting the set of years per title means
    names are shuffled only once.
    """
    title_counts = (
        staged.groupBy("name")
        .agg(F.sort_array(F.collect_set("year")).alias("years"))
        .select(F.posexplode("years").alias("earlier_years", "year"))
        .groupBy("year")
        .agg(
            F.count("*").alias("num_titles"),
            F.count_if(F.col("earlier_years") == 0).alias("num_new_titles"),
        )
    )
    dimension_counts = staged.groupBy("year").agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("platform").alias("num_platforms"),
        F.count_distinct("publisher").alias("num_publishers"),
    )
    return dimension_counts.join(title_counts, "year").select(
        "year",
        "num_rows",
        "num_titles",
        "num_new_titles",
        "num_platforms",
        "num_publishers",
    )


def estimate_distinct_titles(staged: DataFrame) -> DataFrame:
    """Estimate distinct titles per publisher and year, per publisher, and overall.

    One HyperLogLog sketch is built per publisher and year. Higher rollup levels merge those
    sketches, so the input is scanned once and title names are never shuffled.
    """
    sketches = staged.groupBy("publisher", "year").agg(
        F.count("*").alias("rows"),
        # Hash names first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("name"), _HLL_LG_CONFIG_K).alias("names"),
    )
    level = (
        F.when(F.grouping("year") == 0, "publisher_year")
        .when(F.grouping("publisher") == 0, "publisher")
        .otherwise("all")
    )
    estimates = sketches.rollup("publisher", "year").agg(
        level.alias("level"),
        F.sum("rows").alias("num_games"),
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("approx_titles"),
    )
    return estimates.select("level", "publisher", "year", "num_games", "approx_titles")


def build_summary_cube(staged: DataFrame) -> DataFrame:
    """Compute the summary measures for all eight grouping sets of year, genre and platform.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for genre and 1 for platform.
    The input is pre-aggregated so the cube's eightfold expansion applies only to aggregated rows.
    """
    dimensions = ["year", "genre", "platform"]
    pre_aggregated = staged.groupBy(*dimensions).agg(
        F.count("*").alias("rows"),
        F.count("global_sales").alias("global_figures"),
        *[F.sum(column).alias(column) for column in SALES_COLUMNS],
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("rows").alias("num_games"),
        F.try_divide(F.sum("global_sales"), F.sum("global_figures")).alias(
            "avg_global_sales"
        ),
        *[F.sum(column).alias(f"total_{column}") for column in SALES_COLUMNS],
    )
    return cube.select("level", *dimensions, *SUMMARY_MEASURES)


def compute_region_shares(staged: DataFrame) -> DataFrame:
    """Compute sales by genre and region, with shares of the region and genre totals."""
    totals = (
        staged.groupBy("genre")
        .agg(
            *[
                F.sum(finite_or_null(f"{region}_sales")).alias(region)
                for region in REGIONS
            ]
        )
        .unpivot("genre", list(REGIONS), "region", "total_sales")
    )
    shares = {
        f"share_of_{dimension}": F.try_divide(
            "total_sales", F.sum("total_sales").over(Window.partitionBy(dimension))
        )
        for dimension in ("region", "genre")
    }
    return totals.withColumns(shares)


def get_top_titles(staged: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's ``top_n`` titles by sales across platforms, breaking ties by name.

    Spark applies the limit within each task before the shuffle, so a year's titles are not all
    sent to one partition.
    """
    title_sales = (
        staged.filter(is_finite("global_sales"))
        .groupBy("year", "name")
        .agg(
            F.round(F.sum("global_sales"), 2).alias("total_global_sales"),
            F.sort_array(F.collect_set("platform")).alias("platforms"),
        )
    )
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("total_global_sales"), "name"
    )
    return (
        title_sales.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("year", "place", "name", "total_global_sales", "platforms")
    )


def compute_market_share(staged: DataFrame) -> DataFrame:
    """Compute each publisher's yearly market share and rank, counting only positive sales.

    Publishers whose totals are equal to two decimal places share a rank. ``concentration`` is the
    Herfindahl index: the sum of squared market shares for the year.
    """
    publisher_total = F.col("total_global_sales")
    publisher_sales = materialize(
        staged.filter(finite_or_null("global_sales") > 0)
        .groupBy("year", "publisher")
        .agg(
            F.count("*").alias("num_games"),
            F.sum("global_sales").alias("total_global_sales"),
        )
        .withColumn("tier", -F.round(publisher_total, 2))
    )
    tier_totals = publisher_sales.groupBy("year", "tier").agg(
        F.count("*").alias("members"),
        F.sum(publisher_total).alias("sales"),
        F.sum(publisher_total * publisher_total).alias("squares"),
    )
    measures = ["members", "sales", "squares"]
    cumulative_totals = running_totals(
        tier_totals, ["year"], "tier", measures, [magnitude_bands]
    )
    ranked = LookupTable(cumulative_totals, ["year", "tier"], "members").attach(
        publisher_sales
    )
    market_total = F.col("sales_overall")
    return ranked.select(
        "year",
        "publisher",
        "num_games",
        publisher_total,
        (publisher_total / market_total).alias("market_share"),
        (F.col("members_below") + 1).alias("place"),
        (F.col("squares_overall") / (market_total * market_total)).alias(
            "concentration"
        ),
    )


def compute_genre_growth(staged: DataFrame) -> DataFrame:
    """Compute each genre's yearly sales, year-over-year growth ratio and running total."""
    totals = (
        staged.filter(is_finite("global_sales"))
        .groupBy("genre", "year")
        .agg(F.sum("global_sales").alias("total_global_sales"))
    )
    total = F.col("total_global_sales")
    window = Window.partitionBy("genre").orderBy("year")
    previous_total = F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(total).over(window)
    )
    return totals.select(
        "*",
        previous_total.alias("previous_total"),
        F.when(previous_total > 0, total / previous_total).alias("growth_ratio"),
        F.sum(total).over(window).alias("running_total"),
    )


def platform_lifecycle(staged: DataFrame) -> DataFrame:
    """Compute each platform's peak year and the years it reached 5%, 50% and 95% of its releases.

    The peak is the earliest year with the highest sales, rounded to two decimal places.
    """
    yearly_totals = staged.groupBy("platform", "year").agg(
        F.count("*").alias("games"),
        F.sum(finite_or_null("global_sales")).alias("sales"),
    )
    year_quantiles = [
        value_at(
            ceil_div(F.col("games_overall") * percentile, 100), "year", "games"
        ).alias(name)
        for name, percentile in {
            "start_year": 5,
            "median_year": 50,
            "end_year": 95,
        }.items()
    ]
    return (
        running_totals(yearly_totals, ["platform"], "year", ["games"], bands=[])
        .groupBy("platform")
        .agg(
            F.sum("games").alias("num_games"),
            *year_quantiles,
            stable_max_by("year", F.round("sales", 2)).alias("peak_year"),
            F.sum("sales").alias("total_global_sales"),
        )
    )


def platform_overlap(staged: DataFrame) -> DataFrame:
    """Compute the shared title count and Jaccard similarity (``overlap``) for each platform pair.

    To avoid a self-join, titles are grouped by their set of platforms (``lineup``). Each distinct
    set is then exploded into platform pairs and contributes its title count once to each pair.
    """
    platform_sets = materialize(
        staged.groupBy("name")
        .agg(F.sort_array(F.collect_set("platform")).alias("lineup"))
        .groupBy("lineup")
        .agg(F.count("*").alias("titles"))
    )
    exploded = platform_sets.select(
        "*", F.posexplode("lineup").alias("index", "platform_a")
    )
    remaining_platforms = F.slice("lineup", F.col("index") + 2, F.size("lineup"))
    pair_counts = (
        exploded.select(
            "platform_a", F.explode(remaining_platforms).alias("platform_b"), "titles"
        )
        .groupBy("platform_a", "platform_b")
        .agg(F.sum("titles").alias("shared_titles"))
    )
    title_counts = exploded.groupBy("platform_a").agg(F.sum("titles").alias("titles_a"))
    union_size = F.col("titles_a") + F.col("titles_b") - F.col("shared_titles")
    return (
        pair_counts.join(title_counts, "platform_a")
        .join(title_counts.toDF("platform_b", "titles_b"), "platform_b")
        .select("platform_a", "platform_b", "shared_titles", "titles_a", "titles_b")
        .withColumn("overlap", F.col("shared_titles") / union_size)
    )


def compute_sales_distribution(staged: DataFrame) -> DataFrame:
    """Compute exact sales quantiles and the top decile's share of sales per year."""
    histogram = (
        staged.filter(finite_or_null("global_sales") >= 0)
        .groupBy("year", "global_sales")
        .agg(F.count("*").alias("games"))
    )
    sales = F.col("global_sales")
    game_count = F.col("games")
    total_games = F.col("games_overall")
    quantiles = [
        value_at(
            ceil_div(total_games * percentile, 100), "global_sales", "games"
        ).alias(name)
        for name, percentile in {
            "median_sales": 50,
            "p90_sales": 90,
            "p99_sales": 99,
        }.items()
    ]
    games_above = total_games - F.col("games_below") - game_count
    top_decile_count = F.least(
        game_count, F.greatest(ceil_div(total_games, 10) - games_above, F.lit(0))
    )
    top_decile_share = F.try_divide(
        F.sum(sales * top_decile_count), F.sum(sales * game_count)
    )
    return (
        running_totals(
            histogram, ["year"], "global_sales", ["games"], [magnitude_bands]
        )
        .groupBy("year")
        .agg(
            F.sum(game_count).alias("num_games"),
            *quantiles,
            top_decile_share.alias("top_tenth_share"),
        )
    )
