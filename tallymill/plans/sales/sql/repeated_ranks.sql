SELECT rank, count(*) AS row_count
FROM ${staged_sales}
WHERE rank IS NOT NULL
GROUP BY rank
HAVING count(*) > 1
