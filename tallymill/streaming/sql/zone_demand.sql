WITH windows AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        pu_location_id,
        passenger_count
    FROM ${timed_trips}
    WHERE received_at BETWEEN pickup AND pickup + INTERVAL 24 HOUR
)
SELECT
    window_start,
    pu_location_id,
    count(*) AS total_trips,
    sum(passenger_count)::BIGINT AS total_passengers
FROM windows
GROUP BY window_start, pu_location_id
