SELECT * REPLACE (Rank::BIGINT AS Rank, Year::BIGINT AS Year)
FROM ${cleaned_sales}
