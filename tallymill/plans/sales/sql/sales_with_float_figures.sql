WITH text_figures AS (FROM title_sales)
SELECT * FROM ${figure_cast}
