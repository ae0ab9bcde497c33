WITH staged AS ${staged_sales},
counts (model, column_name, check_name, failures) AS (
    SELECT 'staging', 'rank', 'not_null', count(*) - count(rank) FROM staged
    UNION ALL SELECT 'staging', 'name', 'not_null', count(*) - count(name) FROM staged
    UNION ALL SELECT 'staging', 'platform', 'not_null', count(*) - count(platform) FROM staged
    UNION ALL SELECT 'staging', 'year', 'not_null', count(*) - count(year) FROM staged
    UNION ALL
    SELECT 'staging', 'global_sales', 'not_null', count(*) - count(global_sales) FROM staged
    UNION ALL SELECT 'staging', 'rank', 'unique', count(*) FROM ${repeated_ranks}
    UNION ALL
    SELECT 'summary', 'year', 'not_null', count(*) - count(year) FROM ${yearly_sales_summary}
)
SELECT *, failures = 0 AS passed FROM counts
