SELECT Genre, sum(COLUMNS('^.*_Sales$')::DOUBLE) AS "Total_\0"
FROM ${cleaned_file_rows}
GROUP BY Genre
