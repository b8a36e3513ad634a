SELECT rental_id, film_id
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE length < 60
