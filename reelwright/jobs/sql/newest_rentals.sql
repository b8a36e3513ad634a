SELECT *, count(file_name) OVER (PARTITION BY rental_id) > 0 AS dumped
FROM (
    SELECT *, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no FROM rental
    UNION ALL
    SELECT v[1]::BIGINT, v[2]::TIMESTAMP, v[3]::BIGINT, v[4]::BIGINT, v[5]::TIMESTAMP,
           v[6]::BIGINT, v[7]::TIMESTAMP, file_name, line_no
    FROM ${sources/checked_lines}
    WHERE table_name = 'rental' AND reason IS NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY rental_id ORDER BY last_update DESC, file_name DESC NULLS LAST, line_no DESC
)
