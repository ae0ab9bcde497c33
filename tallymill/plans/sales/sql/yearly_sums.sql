SELECT year, total_na_sales, total_eu_sales, total_jp_sales, total_other_sales, total_global_sales
FROM ${yearly_sales_summary}
