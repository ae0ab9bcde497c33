SELECT
    year,
    count(*) AS num_games,
    sum(global_sales) AS total_global_sales,
    avg(global_sales) AS avg_global_sales,
    sum(na_sales) AS total_na_sales,
    sum(eu_sales) AS total_eu_sales,
    sum(jp_sales) AS total_jp_sales,
    sum(other_sales) AS total_other_sales
FROM ${staged_sales}
GROUP BY year
ORDER BY year
