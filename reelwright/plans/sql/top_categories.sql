SELECT category_name AS category, count(*) AS total_rentals
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
GROUP BY ALL
ORDER BY total_rentals DESC, category
LIMIT 3
