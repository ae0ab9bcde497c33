WITH years AS (
    SELECT
        platform, year,
        sum(global_sales) FILTER (isfinite(global_sales)) AS sales,
        sum(count(*)) OVER (PARTITION BY platform ORDER BY year) AS released,
        sum(count(*)) OVER (PARTITION BY platform) AS games
    FROM ${staged_sales}
    GROUP BY platform, year
)
SELECT
    platform,
    max(games)::BIGINT AS num_games,
    min(year) FILTER (100 * released >= 5 * games) AS start_year,
    min(year) FILTER (100 * released >= 50 * games) AS median_year,
    min(year) FILTER (100 * released >= 95 * games) AS end_year,
    first(year ORDER BY round(sales, 2) DESC, year) FILTER (sales IS NOT NULL) AS peak_year,
    sum(sales) AS total_global_sales
FROM years
GROUP BY platform
