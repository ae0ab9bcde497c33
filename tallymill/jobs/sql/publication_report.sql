WITH staged AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_date, rank) AS rank_rows FROM ${staged_snapshots}
),
checked AS (
    SELECT
        snapshot_date,
        count(record_id) AS staged_rows,
        count(record_id) - count(rank) AS null_ranks,
        count(DISTINCT rank) FILTER (rank_rows > 1) AS repeated_ranks,
        count(record_id) - count(global_sales) AS null_global_sales,
        null_ranks + repeated_ranks + null_global_sales = 0 AS passed
    FROM ${snapshot_calendar} LEFT JOIN staged USING (snapshot_date)
    GROUP BY snapshot_date
)
SELECT *, max(snapshot_date) FILTER (passed) OVER (ORDER BY snapshot_date) AS published_date
FROM checked
