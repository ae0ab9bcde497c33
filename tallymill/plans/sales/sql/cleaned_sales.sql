WITH raw_rows AS (FROM title_sales)
SELECT * FROM ${cleaning}
