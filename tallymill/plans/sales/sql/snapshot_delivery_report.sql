WITH days AS (
    SELECT
        snapshot_date,
        count(*) AS line_count,
        count(*) FILTER (received_at >= snapshot_date + 1) AS late_lines,
        min(received_at) AS first_received_at,
        max(received_at) AS last_received_at
    FROM title_snapshots
    GROUP BY snapshot_date
),
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM days
)
SELECT
    snapshot_date,
    CASE WHEN days.line_count IS NULL THEN 'missed'
        WHEN days.late_lines = 0 THEN 'on_time'
        WHEN first_received_at >= snapshot_date + 1 THEN 'late'
        ELSE 'partly_late'
    END AS status,
    coalesce(days.line_count, 0) AS line_count,
    coalesce(days.late_lines, 0) AS late_lines,
    first_received_at,
    last_received_at
FROM calendar LEFT JOIN days USING (snapshot_date)
