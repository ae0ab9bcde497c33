SELECT
    snapshot_date,
    year,
    count(*) AS num_games,
    sum(global_sales) AS total_global_sales,
    avg(global_sales) AS avg_global_sales,
    sum(COLUMNS('^(na|eu|jp|other)_sales$')) AS "total_\0"
FROM ${staged_snapshots}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM title_snapshots)
GROUP BY snapshot_date, year
ORDER BY year
