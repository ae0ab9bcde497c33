-- The non-blank lines of each stored file, numbered from 0 for the header, split into fields.
WITH split AS (
    SELECT
        file_path,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM sales_files
),
lines AS (SELECT file_path, unnest(texts) AS line, generate_subscripts(texts, 1) AS i FROM split)
SELECT
    file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY i) - 1 AS line_number,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '\"', '"'), field), '')
    ) AS fields
FROM lines
WHERE NOT regexp_full_match(line, '[[:space:]]*')
