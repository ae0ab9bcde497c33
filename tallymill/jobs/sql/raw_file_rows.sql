SELECT
    file_path,
    fields[1] AS Rank, fields[2] AS Name, fields[3] AS Platform, fields[4] AS Year,
    fields[5] AS Genre, fields[6] AS Publisher, fields[7] AS NA_Sales, fields[8] AS EU_Sales,
    fields[9] AS JP_Sales, fields[10] AS Other_Sales, fields[11] AS Global_Sales
FROM ${sheet_file_lines}
WHERE line_number > 0 AND regexp_full_match(file_path, 'raw/[^/_.][^/]*\.csv')
