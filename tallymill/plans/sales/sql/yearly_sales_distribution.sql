WITH ordered AS (
    SELECT
        year,
        global_sales AS sales,
        row_number() OVER (PARTITION BY year ORDER BY global_sales) AS place,
        count(*) OVER (PARTITION BY year) AS n
    FROM ${staged_sales}
    WHERE isfinite(global_sales) AND global_sales >= 0
)
SELECT
    year,
    count(*) AS num_games,
    max(sales) FILTER (place = ceil(50 * n / 100)) AS median_sales,
    max(sales) FILTER (place = ceil(90 * n / 100)) AS p90_sales,
    max(sales) FILTER (place = ceil(99 * n / 100)) AS p99_sales,
    sum(sales) FILTER (place > n - ceil(n / 10)) / nullif(sum(sales), 0) AS top_tenth_share
FROM ordered
GROUP BY year
