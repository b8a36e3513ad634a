SELECT * FROM store
UNION ALL BY NAME
SELECT ${jobs/new_store_id} AS store_id, '123 New Location Street' AS address,
       'Fictional City' AS city, 'Fictionland' AS country, '123-456-7890' AS phone
