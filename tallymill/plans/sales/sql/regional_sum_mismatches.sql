SELECT
    rank, name, platform, year, global_sales,
    na_sales + eu_sales + jp_sales + other_sales AS regional_sales,
    global_sales - regional_sales AS gap
FROM ${staged_sales}
WHERE isfinite(na_sales) AND isfinite(eu_sales) AND isfinite(jp_sales) AND isfinite(other_sales)
    AND isfinite(global_sales) AND abs(gap) > 0.025
