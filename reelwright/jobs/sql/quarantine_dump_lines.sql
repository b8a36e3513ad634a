SELECT file_name, line_no, table_name, reason, column_name, raw_line
FROM ${sources/checked_lines}
WHERE reason IS NOT NULL
