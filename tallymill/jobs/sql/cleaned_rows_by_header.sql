WITH text_rows AS (
    SELECT
        file_path,
        fields[list_position(names, 'rank')] AS Rank,
        fields[list_position(names, 'name')] AS Name,
        fields[list_position(names, 'platform')] AS Platform,
        fields[list_position(names, 'year')] AS Year,
        fields[list_position(names, 'genre')] AS Genre,
        fields[list_position(names, 'publisher')] AS Publisher,
        fields[list_position(names, 'na_sales')] AS NA_Sales,
        fields[list_position(names, 'eu_sales')] AS EU_Sales,
        fields[list_position(names, 'jp_sales')] AS JP_Sales,
        fields[list_position(names, 'other_sales')] AS Other_Sales,
        fields[list_position(names, 'global_sales')] AS Global_Sales
    FROM ${sheet_file_lines} JOIN ${sheet_file_headers} USING (file_path)
    WHERE line_number > 0 AND regexp_full_match(file_path, '(raw|incoming)/[^/_.][^/]*\.csv')
)
SELECT * FROM ${line_cleaning}
