SELECT file_name, table_name, make_timestamp(epoch_us(min(exported_at))) AS exported_at,
       count(DISTINCT line_no) FILTER (raw_line NOT IN ('', '\.')) AS data_lines,
       count(*) - count(DISTINCT line_no) AS repeated_lines,
       bool_or(raw_line = '\.')
           AND list_sort(list(DISTINCT line_no)) = generate_series(1, count(DISTINCT line_no))
           AS complete
FROM dump_lines
GROUP BY file_name, table_name
