WITH counts AS (
    SELECT vendor_id, (received_at::DATE - trip_date)::INTEGER AS days_late, count(*) AS trip_count
    FROM ${timed_trips}
    WHERE pickup IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(trip_count) OVER (PARTITION BY vendor_id ORDER BY days_late)
        / sum(trip_count) OVER (PARTITION BY vendor_id) AS arrived_share
FROM counts
