SELECT *, false AS is_new FROM film
UNION ALL
SELECT (SELECT coalesce(max(film_id), 0) FROM film)
           + row_number() OVER (ORDER BY file_name, line_no),
       v[1], v[2], v[3]::INTEGER, v[4]::BIGINT, 3, 4.99, v[5]::INTEGER, 19.99, 'G',
       TIMESTAMP '2025-02-15', NULL, true
FROM ${sources/checked_lines}
WHERE table_name = 'new_film' AND reason IS NULL
