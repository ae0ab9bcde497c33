SELECT *, count(*) OVER trip AS copies
FROM taxi_trips
WINDOW trip AS (
    PARTITION BY vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id,
        do_location_id, passenger_count, trip_distance, fare_amount, total_amount
)
QUALIFY row_number() OVER (trip ORDER BY received_at, record_id) = 1
