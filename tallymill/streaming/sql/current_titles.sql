SELECT
    name, platform, snapshot_date, record_id, rank, year, genre, publisher, COLUMNS('_sales$'),
    count(*) OVER title AS times_seen
FROM ${staged_snapshots}
WINDOW title AS (PARTITION BY name, platform)
QUALIFY row_number() OVER (title ORDER BY snapshot_date DESC, record_id DESC) = 1
