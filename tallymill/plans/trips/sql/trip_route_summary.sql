SELECT
    pu_location_id,
    do_location_id,
    count(*) AS total_trips,
    sum(trip_distance) AS total_distance,
    sum(fare_amount) AS total_fare,
    median(seconds::DOUBLE) FILTER (seconds > 0) AS median_seconds
FROM ${timed_trips}
GROUP BY pu_location_id, do_location_id
