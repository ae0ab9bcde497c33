SELECT year, num_games FROM ${yearly_sales_summary}
