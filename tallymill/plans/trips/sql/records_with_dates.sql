SELECT * EXCLUDE (pickup, dropoff, seconds, trip_date)
    REPLACE (pickup::DATE AS lpep_pickup_datetime, dropoff::DATE AS lpep_dropoff_datetime)
FROM ${timed_records}
