WITH staged AS ${staged_snapshots}
SELECT snapshot_date, 'rank_unique' AS check_name, rank, count(*) AS row_count
FROM staged WHERE rank IS NOT NULL GROUP BY snapshot_date, rank HAVING count(*) > 1
UNION ALL
SELECT snapshot_date, 'rank_not_null', rank, count(*)
FROM staged WHERE rank IS NULL GROUP BY snapshot_date, rank
UNION ALL
SELECT snapshot_date, 'global_sales_not_null', rank, count(*)
FROM staged WHERE global_sales IS NULL GROUP BY snapshot_date, rank
