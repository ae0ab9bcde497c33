WITH null_counts AS (SELECT count(*) - count(COLUMNS(*)) FROM ${staged_trips}),
counts AS (
    SELECT 'staging' AS model, column_name, failures
    FROM null_counts UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'summary', 'trip_date', count(*) - count(trip_date) FROM ${daily_trip_summary}
)
SELECT model, column_name, 'not_null' AS check_name, failures, failures = 0 AS passed FROM counts
