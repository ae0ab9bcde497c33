WITH cells AS (
    FROM (SELECT * EXCLUDE (file_path) FROM ${raw_file_rows})
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
),
header AS (
    SELECT
        unnest(range(1, 12))::INTEGER AS position,
        unnest([
            'Rank', 'Name', 'Platform', 'Year', 'Genre', 'Publisher',
            'NA_Sales', 'EU_Sales', 'JP_Sales', 'Other_Sales', 'Global_Sales'
        ]) AS column_name
)
SELECT
    position,
    column_name,
    CASE WHEN count(value) = 0 THEN 'string'
        WHEN count(TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS INTEGER)) = count(value)
            THEN 'int'
        WHEN count(TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT)) = count(value)
            THEN 'bigint'
        WHEN count(TRY_CAST(value AS DOUBLE)) = count(value) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count
FROM header LEFT JOIN cells USING (column_name)
GROUP BY position, column_name
