SELECT Genre, sum(COLUMNS('^.*_Sales$')::DOUBLE) AS "Total_\0"
FROM ${cleaned_sales}
GROUP BY Genre
