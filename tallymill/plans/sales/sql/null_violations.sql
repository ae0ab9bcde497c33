WITH staged AS ${staged_sales}
SELECT 'rank' AS column_name, * FROM staged WHERE rank IS NULL
UNION ALL SELECT 'name', * FROM staged WHERE name IS NULL
UNION ALL SELECT 'platform', * FROM staged WHERE platform IS NULL
UNION ALL SELECT 'year', * FROM staged WHERE year IS NULL
UNION ALL SELECT 'global_sales', * FROM staged WHERE global_sales IS NULL
