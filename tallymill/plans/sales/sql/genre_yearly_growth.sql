WITH totals AS (
    SELECT genre, year, sum(global_sales) AS total
    FROM ${staged_sales}
    WHERE isfinite(global_sales)
    GROUP BY genre, year
)
SELECT
    this.genre, this.year,
    this.total AS total_global_sales,
    previous.total AS previous_total,
    CASE WHEN previous.total > 0 THEN this.total / previous.total END AS growth_ratio,
    sum(this.total) OVER (PARTITION BY this.genre ORDER BY this.year) AS running_total
FROM totals AS this
LEFT JOIN totals AS previous
    ON previous.genre IS NOT DISTINCT FROM this.genre AND previous.year = this.year - 1
