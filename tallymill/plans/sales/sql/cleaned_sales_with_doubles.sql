SELECT Rank, Name, Platform, Year, Genre, Publisher, COLUMNS('^.*_Sales$')::DOUBLE AS "\0"
FROM ${cleaned_sales}
