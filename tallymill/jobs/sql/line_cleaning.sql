-- The cleaned rows of text_rows, in which the rank is text too.
WITH raw_rows AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(Rank, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
            AS rank,
        NA_Sales AS na_sales, EU_Sales AS eu_sales, JP_Sales AS jp_sales,
        Other_Sales AS other_sales, Global_Sales AS global_sales
    )
    FROM text_rows
)
SELECT * FROM ${cleaning}
