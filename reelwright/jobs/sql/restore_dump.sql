SELECT table_name, files, count(line_no) AS data_lines,
       count(line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM (SELECT table_name, count(DISTINCT file_name) AS files FROM dump_lines GROUP BY ALL)
LEFT JOIN ${sources/checked_lines} USING (table_name)
GROUP BY ALL
