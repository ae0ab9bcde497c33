-- Every trip record with its parsed times.
WITH parsed AS (
    SELECT
        *,
        TRY_CAST(
            regexp_extract(
                regexp_replace(COLUMNS('lpep_(.*)_datetime'), '^0000', ''),
                '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'
            ) AS TIMESTAMP
        ) AS "\1"
    FROM taxi_trips
)
SELECT *, date_diff('second', pickup, dropoff) AS seconds, pickup::DATE AS trip_date
FROM parsed
