SELECT film_id, title, count(*) AS total_rentals
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
GROUP BY ALL
ORDER BY total_rentals DESC, film_id
LIMIT 10
