SELECT
    trip_date,
    count(*) AS total_trips,
    sum(trip_distance) AS total_distance,
    sum(fare_amount) AS total_fare
FROM ${timed_trips}
GROUP BY trip_date
