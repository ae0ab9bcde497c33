SELECT
    Rank AS rank, Name AS name, Platform AS platform, Year AS year, Genre AS genre,
    Publisher AS publisher, NA_Sales AS na_sales, EU_Sales AS eu_sales, JP_Sales AS jp_sales,
    Other_Sales AS other_sales, Global_Sales AS global_sales
FROM ${cleaned_sales}
