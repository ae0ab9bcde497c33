SELECT *
FROM title_sales
WHERE name IS NOT NULL AND platform IS NOT NULL AND year IS NOT NULL
