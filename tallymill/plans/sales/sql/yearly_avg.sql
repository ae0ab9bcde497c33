SELECT year, avg_global_sales FROM ${yearly_sales_summary}
