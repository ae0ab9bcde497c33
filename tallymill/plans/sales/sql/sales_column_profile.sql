WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM title_sales)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL),
names AS (
    SELECT unnest([
        'rank', 'name', 'platform', 'year', 'genre', 'publisher',
        'na_sales', 'eu_sales', 'jp_sales', 'other_sales', 'global_sales'
    ]) AS column_name
)
SELECT
    column_name,
    (SELECT count(*) FROM title_sales) AS row_count,
    ((SELECT count(*) FROM title_sales) - coalesce(sum(n), 0))::BIGINT AS null_count,
    coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
