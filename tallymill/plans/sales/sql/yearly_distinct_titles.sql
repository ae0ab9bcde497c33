WITH dated AS (SELECT *, min(year) OVER (PARTITION BY name) AS first_year FROM ${staged_sales})
SELECT
    year,
    count(*) AS num_rows,
    count(DISTINCT name) AS num_titles,
    count(DISTINCT name) FILTER (year = first_year) AS num_new_titles,
    count(DISTINCT platform) AS num_platforms,
    count(DISTINCT publisher) AS num_publishers
FROM dated
GROUP BY year
