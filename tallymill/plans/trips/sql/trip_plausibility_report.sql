WITH faults AS (
    SELECT
        trip_date,
        passenger_count IS NULL OR passenger_count <= 0 AS passengers,
        pickup IS NULL OR dropoff IS NULL OR dropoff <= pickup AS times,
        trip_distance IS NULL OR NOT isfinite(trip_distance) OR trip_distance <= 0 AS distance,
        fare_amount IS NULL OR NOT isfinite(fare_amount) OR fare_amount < 0 AS fare,
        (isfinite(fare_amount) AND isfinite(total_amount) AND total_amount < fare_amount) IS TRUE
            AS total
    FROM ${timed_records}
)
SELECT
    trip_date,
    count(*) AS row_count,
    count(*) FILTER (passengers) AS no_passengers,
    count(*) FILTER (times) AS bad_times,
    count(*) FILTER (distance) AS bad_distance,
    count(*) FILTER (fare) AS bad_fare,
    count(*) FILTER (total) AS total_below_fare,
    count(*) FILTER (NOT (passengers OR times OR distance OR fare OR total)) AS sound_rows
FROM faults
GROUP BY trip_date
