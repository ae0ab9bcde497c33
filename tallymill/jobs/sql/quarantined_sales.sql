WITH raw_rows AS (SELECT *, year AS raw_year FROM title_sales)
SELECT
    CASE WHEN name IS NULL THEN 'name_missing'
        WHEN platform IS NULL THEN 'platform_missing'
        WHEN raw_year IS NULL THEN 'year_missing'
        ELSE 'year_unreadable'
    END AS reason,
    * EXCLUDE (raw_year) REPLACE (raw_year AS year)
FROM ${year_cast} AS sheet
WHERE name IS NULL OR platform IS NULL OR sheet.year IS NULL
