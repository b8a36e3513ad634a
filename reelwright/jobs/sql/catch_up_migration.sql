WITH films AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM (FROM film UNION ALL BY NAME FROM ${jobs/load_film_dump})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY film_id ORDER BY last_update DESC, file_name DESC NULLS LAST, line_no DESC
    )
), clerks AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM (FROM staff UNION ALL BY NAME FROM ${jobs/load_staff_dump})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY staff_id ORDER BY last_update DESC, file_name DESC NULLS LAST, line_no DESC
    )
), payments AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM (FROM payment UNION ALL BY NAME FROM ${sources/payment_lines})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payment_id ORDER BY file_name DESC NULLS LAST, line_no DESC
    )
), renters AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM (
        SELECT *, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no FROM renter
        UNION ALL
        SELECT v[1]::BIGINT, v[2]::BIGINT, v[3], v[4], v[5], v[6]::BIGINT, v[7] = 't', v[8]::DATE,
               v[9]::TIMESTAMP, v[10]::INTEGER, file_name, line_no
        FROM ${sources/checked_lines}
        WHERE table_name = 'renter' AND reason IS NULL
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY last_update DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC
    )
), rentals AS (
    SELECT * EXCLUDE (file_name, line_no, dumped) FROM ${jobs/newest_rentals}
), later AS (
    WITH film AS (FROM films), staff AS (FROM clerks), payment AS (FROM payments),
         renter AS (FROM renters), rental AS (FROM rentals)
    FROM ${jobs/collection_rows}
), changes AS (
    SELECT collection, count(*) - count(earlier.content) AS inserted,
           count(*) FILTER (earlier.content <> later.content) AS updated,
           count(*) - count(later.content) AS removed
    FROM ${jobs/collection_rows} earlier FULL JOIN later USING (collection, key)
    GROUP BY collection
)
SELECT table_name AS collection, row_count AS rows_before, coalesce(inserted, 0) AS rows_inserted,
       coalesce(updated, 0) AS rows_updated, coalesce(removed, 0) AS rows_removed,
       rows_before + rows_inserted - rows_removed AS rows_after,
       if(table_name = 'rental', (
           SELECT count(*) FROM rentals WHERE coalesce(return_date, '2005-05-24') = '2005-05-24'
       ), NULL) AS open_rentals
FROM ${jobs/migrate_database} LEFT JOIN changes ON table_name = changes.collection
