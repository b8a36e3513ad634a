SELECT file_name, line_no, v[1]::BIGINT AS film_id, v[2] AS title, v[3] AS description,
       v[4]::INTEGER AS release_year, v[5]::BIGINT AS language_id,
       v[6]::INTEGER AS rental_duration, v[7]::DECIMAL(4, 2) AS rental_rate,
       v[8]::INTEGER AS length, v[9]::DECIMAL(5, 2) AS replacement_cost, v[10] AS rating,
       v[11]::TIMESTAMP AS last_update,
       [
           if(item[1] = '"', regexp_replace(item[2:-2], '\\(.)', '\1', 'g'), nullif(item, 'NULL'))
           FOR item IN regexp_extract_all(v[12], '"([^"\\]|\\.)*"|[^,{}]+')
       ] AS special_features
FROM ${sources/checked_lines}
WHERE table_name = 'film' AND reason IS NULL
