SELECT 'actor' AS table_name, count(*) AS row_count FROM actor
UNION ALL SELECT 'address', count(*) FROM address
UNION ALL SELECT 'film', count(*) FROM film
UNION ALL SELECT 'film_actor', count(*) FROM film_actor
UNION ALL SELECT 'film_category', count(*) FROM film_category
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'payment', count(*) FROM payment
UNION ALL SELECT 'rental', count(*) FROM rental
UNION ALL SELECT 'renter', count(*) FROM renter
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'store', count(*) FROM store
