-- The rows of text_figures with the five figures read as 32-bit floats.
SELECT
    * EXCLUDE (na_sales, eu_sales, jp_sales, other_sales, global_sales),
    TRY_CAST(
        regexp_extract(
            COLUMNS('^.*_sales$'),
            '^[[:space:]]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity))'
                || '[[:space:]]*$',
            1
        ) AS FLOAT
    ) AS "\0"
FROM text_figures
