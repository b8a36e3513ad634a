SELECT table_name AS collection, row_count AS rows_migrated,
       coalesce(rows_after, row_count + if(table_name = 'store', 1, 0)) AS rows_final,
       CASE table_name
           WHEN 'staff' THEN row_count
           WHEN 'inventory'
               THEN (SELECT count(*) FROM inventory WHERE store_id <> ${jobs/new_store_id})
           ELSE 0
       END AS rows_modified
FROM ${jobs/migrate_database} LEFT JOIN ${jobs/purge_short_films} USING (table_name)
