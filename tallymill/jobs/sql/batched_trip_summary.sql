SELECT
    trip_date,
    count(*) AS total_trips,
    sum(trip_distance) AS total_distance,
    sum(fare_amount) AS total_fare,
    count(DISTINCT date_trunc('month', received_at)) AS batch_count,
    max(received_at) AS last_received_at
FROM ${timed_trips}
GROUP BY trip_date
