SELECT
    name, platform, record_id, rank, year, genre, publisher, COLUMNS('_sales$'),
    min(snapshot_date) OVER title AS first_seen,
    snapshot_date AS last_seen
FROM ${staged_snapshots}
WINDOW title AS (PARTITION BY name, platform)
QUALIFY row_number() OVER (title ORDER BY snapshot_date DESC, record_id DESC) = 1
