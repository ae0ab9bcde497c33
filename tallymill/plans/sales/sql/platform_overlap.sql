WITH catalogs AS (
    SELECT *, count(*) OVER (PARTITION BY platform) AS titles
    FROM (SELECT DISTINCT platform, name FROM ${staged_sales})
)
SELECT
    a.platform AS platform_a,
    b.platform AS platform_b,
    count(*) AS shared_titles,
    a.titles AS titles_a,
    b.titles AS titles_b,
    count(*) / (a.titles + b.titles - count(*)) AS overlap
FROM catalogs AS a
JOIN catalogs AS b ON a.name = b.name AND a.platform < b.platform
GROUP BY a.platform, b.platform, a.titles, b.titles
