WITH raw_rows AS (FROM title_snapshots)
SELECT * FROM ${staging}
