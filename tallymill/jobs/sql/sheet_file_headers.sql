SELECT
    file_path,
    list_transform(fields, lambda field: translate(
        trim(coalesce(field, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS names
FROM ${sheet_file_lines}
WHERE line_number = 0
