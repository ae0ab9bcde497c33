WITH records AS (
    SELECT DISTINCT * EXCLUDE (record_id, received_at)
    FROM ${timed_trips}
    WHERE isfinite(fare_amount)
),
matched AS (
    SELECT
        *,
        EXISTS (
            FROM records AS charge
            WHERE charge.fare_amount = -record.fare_amount
                AND charge.total_amount IS NOT DISTINCT FROM -record.total_amount
                AND charge.vendor_id IS NOT DISTINCT FROM record.vendor_id
                AND charge.lpep_pickup_datetime IS NOT DISTINCT FROM record.lpep_pickup_datetime
                AND charge.lpep_dropoff_datetime IS NOT DISTINCT FROM record.lpep_dropoff_datetime
                AND charge.pu_location_id IS NOT DISTINCT FROM record.pu_location_id
                AND charge.do_location_id IS NOT DISTINCT FROM record.do_location_id
                AND charge.passenger_count = record.passenger_count
                AND charge.trip_distance IS NOT DISTINCT FROM record.trip_distance
        ) AS has_opposite
    FROM records AS record
)
SELECT
    trip_date,
    count(*) FILTER (fare_amount >= 0) AS charged_trips,
    count(*) FILTER (fare_amount < 0 AND has_opposite) AS refunded_trips,
    count(*) FILTER (fare_amount < 0 AND NOT has_opposite) AS unmatched_refunds,
    coalesce(sum(fare_amount) FILTER (fare_amount > 0 AND NOT has_opposite), 0) AS kept_fare,
    coalesce(sum(-fare_amount) FILTER (fare_amount < 0 AND NOT has_opposite), 0) AS unmatched_fare
FROM matched
GROUP BY trip_date
