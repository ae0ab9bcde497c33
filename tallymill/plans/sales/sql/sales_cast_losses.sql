WITH raw_rows AS (
    SELECT *, [year, na_sales, eu_sales, jp_sales, other_sales, global_sales] AS texts
    FROM title_sales
),
text_figures AS ${year_cast},
cells AS (
    SELECT
        unnest(['year', 'na_sales', 'eu_sales', 'jp_sales', 'other_sales', 'global_sales'])
            AS column_name,
        unnest(texts) AS raw_value,
        unnest([year, na_sales, eu_sales, jp_sales, other_sales, global_sales]) AS number,
        name IS NOT NULL AND platform IS NOT NULL AND year IS NOT NULL AS is_kept
    FROM ${figure_cast}
)
SELECT column_name, raw_value, count(*) AS row_count, count(*) FILTER (is_kept) AS kept_rows
FROM cells
WHERE raw_value IS NOT NULL AND number IS NULL
GROUP BY column_name, raw_value
