SELECT file_name, line_no, v[1]::BIGINT AS staff_id, v[2] AS first_name, v[3] AS last_name,
       v[4]::BIGINT AS address_id, v[5] AS email, v[6]::BIGINT AS store_id, v[7] = 't' AS active,
       v[8] AS username, v[9] AS password, v[10]::TIMESTAMP AS last_update,
       unhex(v[11][3:]) AS picture
FROM ${sources/checked_lines}
WHERE table_name = 'staff' AND reason IS NULL
