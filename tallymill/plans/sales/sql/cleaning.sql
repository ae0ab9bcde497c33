-- The rows of raw_rows, cast, without those that lack a name, a platform or a year.
WITH text_figures AS ${year_cast}
SELECT * RENAME (
    rank AS Rank, name AS Name, platform AS Platform, year AS Year, genre AS Genre,
    publisher AS Publisher, na_sales AS NA_Sales, eu_sales AS EU_Sales, jp_sales AS JP_Sales,
    other_sales AS Other_Sales, global_sales AS Global_Sales
)
FROM ${figure_cast}
WHERE name IS NOT NULL AND platform IS NOT NULL AND year IS NOT NULL
