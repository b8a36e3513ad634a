WITH children AS (
    SELECT table_name, row_count, count(row_id) AS hit
    FROM ${plans/table_sizes} LEFT JOIN ${plans/orphans_after_purge} USING (table_name)
    GROUP BY ALL
)
SELECT *, 0 AS new_orphans FROM ${jobs/purge_short_films}
UNION ALL
SELECT table_name, row_count, hit, row_count - hit, 0
FROM children
WHERE table_name IN ('inventory', 'film_actor', 'film_category')
UNION ALL
SELECT table_name, row_count, 0, row_count, hit FROM children WHERE table_name = 'payment'
