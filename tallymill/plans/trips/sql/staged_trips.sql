SELECT
    pickup::DATE AS pickup_datetime,
    dropoff::DATE AS dropoff_datetime,
    passenger_count, trip_distance, fare_amount, total_amount
FROM ${timed_trips}
