WITH days AS (
    SELECT trip_date AS pickup_date, count(*) AS trips
    FROM ${timed_trips}
    WHERE pickup IS NOT NULL
    GROUP BY trip_date
),
calendar AS (SELECT DISTINCT pickup_date + unnest(range(8))::INTEGER AS trip_date FROM days)
SELECT
    trip_date,
    coalesce(max(trips) FILTER (pickup_date = trip_date), 0) AS total_trips,
    coalesce(sum(trips) FILTER (pickup_date > trip_date - 7), 0) / 7 AS avg_trips_7d,
    coalesce(max(trips) FILTER (pickup_date = trip_date - 7), 0) AS trips_week_before,
    total_trips / nullif(trips_week_before, 0) AS week_ratio
FROM calendar JOIN days ON pickup_date BETWEEN trip_date - 7 AND trip_date
GROUP BY trip_date
