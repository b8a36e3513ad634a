WITH short AS (SELECT film_id FROM film WHERE length < 60)
SELECT 'payment' AS table_name, film_id, payment_id AS row_id, amount
FROM payment JOIN ${plans/rentals_of_short_films} USING (rental_id)
UNION ALL
SELECT 'inventory', film_id, inventory_id, NULL FROM inventory JOIN short USING (film_id)
UNION ALL
SELECT 'film_actor', film_id, actor_id, NULL FROM film_actor JOIN short USING (film_id)
UNION ALL
SELECT 'film_category', film_id, category_id, NULL FROM film_category JOIN short USING (film_id)
