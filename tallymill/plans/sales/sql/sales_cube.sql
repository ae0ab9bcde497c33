SELECT
    grouping(year, genre, platform)::INTEGER AS level,
    year, genre, platform,
    count(*) AS num_games,
    sum(global_sales) AS total_global_sales,
    avg(global_sales) AS avg_global_sales,
    sum(COLUMNS('^(na|eu|jp|other)_sales$')) AS "total_\0"
FROM ${staged_sales}
GROUP BY CUBE (year, genre, platform)
HAVING count(*) > 0
