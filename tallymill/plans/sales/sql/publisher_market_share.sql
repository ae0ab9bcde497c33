WITH shares AS (
    SELECT
        year, publisher,
        count(*) AS num_games,
        sum(global_sales) AS total_global_sales,
        sum(global_sales) / sum(sum(global_sales)) OVER (PARTITION BY year) AS market_share
    FROM ${staged_sales}
    WHERE isfinite(global_sales) AND global_sales > 0
    GROUP BY year, publisher
)
SELECT
    *,
    rank() OVER (PARTITION BY year ORDER BY round(total_global_sales, 2) DESC) AS place,
    sum(market_share * market_share) OVER (PARTITION BY year) AS concentration
FROM shares
