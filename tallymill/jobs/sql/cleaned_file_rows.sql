WITH text_rows AS ${raw_file_rows}
SELECT * FROM ${line_cleaning}
