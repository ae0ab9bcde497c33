WITH titles AS ${daily_titles},
compared AS (
    SELECT
        coalesce(newer.snapshot_date, older.next_date) AS snapshot_date,
        coalesce(newer.name, older.name) AS name,
        coalesce(newer.platform, older.platform) AS platform,
        coalesce(newer.previous_date, older.snapshot_date) AS previous_date,
        CASE WHEN older.name IS NULL THEN 'added'
            WHEN newer.name IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_type,
        list_filter([
            if(newer.year IS DISTINCT FROM older.year, 'year', NULL),
            if(newer.genre IS DISTINCT FROM older.genre, 'genre', NULL),
            if(newer.publisher IS DISTINCT FROM older.publisher, 'publisher', NULL),
            if(newer.na_sales IS DISTINCT FROM older.na_sales, 'na_sales', NULL),
            if(newer.eu_sales IS DISTINCT FROM older.eu_sales, 'eu_sales', NULL),
            if(newer.jp_sales IS DISTINCT FROM older.jp_sales, 'jp_sales', NULL),
            if(newer.other_sales IS DISTINCT FROM older.other_sales, 'other_sales', NULL),
            if(newer.global_sales IS DISTINCT FROM older.global_sales, 'global_sales', NULL)
        ], lambda differing: differing IS NOT NULL) AS changed_columns
    FROM titles AS newer
    FULL JOIN titles AS older
        ON newer.name = older.name AND newer.platform = older.platform
        AND newer.previous_date = older.snapshot_date
)
SELECT * REPLACE (if(change_type = 'changed', changed_columns, []) AS changed_columns)
FROM compared
WHERE snapshot_date IS NOT NULL AND previous_date IS NOT NULL
    AND (change_type <> 'changed' OR len(changed_columns) > 0)
