-- The rows of raw_rows with the year read as a 32-bit integer.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(year, '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[[:space:]]*')
        THEN TRY_CAST(regexp_replace(year, '(?s)[[:space:]]*([+-]?)([0-9]*).*', '\10\2') AS INTEGER)
    END AS year
)
FROM raw_rows
