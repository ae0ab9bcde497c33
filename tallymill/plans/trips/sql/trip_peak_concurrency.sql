WITH trips AS (FROM ${timed_trips} WHERE seconds BETWEEN 1 AND 86400),
changes AS (
    SELECT pickup AS instant, 1 AS step FROM trips
    UNION ALL SELECT dropoff, -1 FROM trips
    UNION ALL SELECT dropoff::DATE::TIMESTAMP, 0 FROM trips
),
levels AS (
    SELECT instant, sum(sum(step)) OVER (ORDER BY instant)::BIGINT AS under_way
    FROM changes
    GROUP BY instant
)
SELECT
    instant::DATE AS trip_date,
    max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY trip_date
