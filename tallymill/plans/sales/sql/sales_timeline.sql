SELECT year, num_games, total_global_sales FROM ${yearly_sales_summary} ORDER BY year
