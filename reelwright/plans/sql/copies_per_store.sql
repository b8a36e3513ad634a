SELECT store_id, count(*) AS total_films
FROM inventory
WHERE film_id IN (SELECT film_id FROM film)
GROUP BY ALL
