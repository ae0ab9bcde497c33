WITH totals AS (
    SELECT
        snapshot_date, previous_date, next_date, year,
        count(*) AS games,
        sum(global_sales) FILTER (isfinite(global_sales)) AS sales
    FROM ${staged_snapshots} JOIN ${snapshot_calendar} USING (snapshot_date)
    GROUP BY ALL
)
SELECT
    coalesce(newer.snapshot_date, older.next_date) AS snapshot_date,
    coalesce(newer.year, older.year) AS year,
    coalesce(newer.games, 0) AS num_games,
    coalesce(older.games, 0) AS previous_num_games,
    coalesce(newer.sales, 0) AS total_global_sales,
    coalesce(older.sales, 0) AS previous_global_sales
FROM (FROM totals WHERE previous_date IS NOT NULL) AS newer
FULL JOIN (FROM totals WHERE next_date IS NOT NULL) AS older
    ON newer.previous_date = older.snapshot_date AND newer.year = older.year
WHERE num_games <> previous_num_games OR abs(total_global_sales - previous_global_sales) > 0.005
