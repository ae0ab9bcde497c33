WITH titles AS (
    SELECT
        year, name,
        round(sum(global_sales), 2) AS total_global_sales,
        list_sort(list(DISTINCT platform)) AS platforms
    FROM ${staged_sales}
    WHERE isfinite(global_sales)
    GROUP BY year, name
)
SELECT
    year,
    row_number() OVER (PARTITION BY year ORDER BY total_global_sales DESC, name)::INTEGER AS place,
    name, total_global_sales, platforms
FROM titles
QUALIFY place <= 10
