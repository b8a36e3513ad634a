SELECT store_id, count(*) AS films_per_store
FROM (SELECT DISTINCT store_id, film_id FROM inventory)
GROUP BY ALL
