WITH files AS (
    SELECT
        file_path,
        coalesce(names, []) AS found,
        [
            'rank', 'name', 'platform', 'year', 'genre', 'publisher',
            'na_sales', 'eu_sales', 'jp_sales', 'other_sales', 'global_sales'
        ] AS expected
    FROM sales_files LEFT JOIN ${sheet_file_headers} USING (file_path)
    WHERE ends_with(file_path, '.csv')
)
SELECT
    file_path,
    CASE WHEN len(found) = 0 THEN 'empty'
        WHEN found = expected THEN 'same'
        WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
        ELSE 'different'
    END AS status,
    list_filter(expected, lambda name: NOT list_contains(found, name)) AS missing_columns,
    list_filter(found, lambda name: NOT list_contains(expected, name)) AS extra_columns
FROM files
