-- Each date's one row per title and platform.
SELECT *
FROM ${staged_snapshots} JOIN ${snapshot_calendar} USING (snapshot_date)
QUALIFY record_id = max(record_id) OVER (PARTITION BY snapshot_date, name, platform)
