-- The cleaned rows of raw_rows with lower-case names and 64-bit numbers.
SELECT * REPLACE (
    Rank AS rank, Name AS name, Platform AS platform, Year::BIGINT AS year, Genre AS genre,
    Publisher AS publisher, NA_Sales::DOUBLE AS na_sales, EU_Sales::DOUBLE AS eu_sales,
    JP_Sales::DOUBLE AS jp_sales, Other_Sales::DOUBLE AS other_sales,
    Global_Sales::DOUBLE AS global_sales
)
FROM ${cleaning}
