WITH figures AS (
    SELECT
        genre,
        unnest(['na', 'eu', 'jp', 'other']) AS region,
        unnest([na_sales, eu_sales, jp_sales, other_sales]) AS sales
    FROM ${staged_sales}
),
totals AS (
    SELECT genre, region, sum(sales) FILTER (isfinite(sales)) AS total_sales
    FROM figures
    GROUP BY genre, region
)
SELECT
    *,
    total_sales / nullif(sum(total_sales) OVER (PARTITION BY region), 0) AS share_of_region,
    total_sales / nullif(sum(total_sales) OVER (PARTITION BY genre), 0) AS share_of_genre
FROM totals
