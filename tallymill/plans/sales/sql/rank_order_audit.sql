WITH placed AS (
    SELECT
        rank, name, platform, global_sales,
        rank() OVER (ORDER BY rank) AS stated_place,
        rank() OVER (ORDER BY global_sales DESC) AS first_place,
        count(*) OVER (ORDER BY global_sales DESC) AS last_place
    FROM ${staged_sales}
    WHERE rank IS NOT NULL AND isfinite(global_sales)
)
SELECT
    *,
    CASE WHEN stated_place BETWEEN first_place AND last_place THEN 0
        ELSE least(abs(stated_place - first_place), abs(stated_place - last_place))
    END AS displacement
FROM placed
