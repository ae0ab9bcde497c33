WITH runs AS (
    -- Along a run, the date's number and the count of equal rows so far rise together.
    SELECT
        *,
        day_number - row_number() OVER (
            PARTITION BY name, platform, year, genre, publisher,
                na_sales, eu_sales, jp_sales, other_sales, global_sales
            ORDER BY day_number
        ) AS run
    FROM ${daily_titles}
)
SELECT
    name, platform,
    min(snapshot_date) AS valid_from,
    last(next_date ORDER BY snapshot_date) AS valid_to,
    row_number() OVER (PARTITION BY name, platform ORDER BY min(snapshot_date))::INTEGER AS version,
    year, genre, publisher, na_sales, eu_sales, jp_sales, other_sales, global_sales
FROM runs
GROUP BY name, platform, run, year, genre, publisher,
    na_sales, eu_sales, jp_sales, other_sales, global_sales
