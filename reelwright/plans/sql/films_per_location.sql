SELECT store_id, count(*) AS films_per_store
FROM (SELECT DISTINCT store_id, title FROM inventory JOIN film USING (film_id))
GROUP BY ALL
