-- Every row of every table: its primary key as a list, and the foreign keys that it holds.
SELECT 'film_actor' AS table_name, [actor_id, film_id] AS key,
       MAP {'actor_id': actor_id, 'film_id': film_id} AS holds
FROM film_actor
UNION ALL SELECT 'actor', [actor_id], NULL FROM actor
UNION ALL SELECT 'address', [address_id], NULL FROM address
UNION ALL SELECT 'film', [film_id], NULL FROM film
UNION ALL SELECT 'film_category', [film_id, category_id], MAP {'film_id': film_id}
          FROM film_category
UNION ALL SELECT 'inventory', [inventory_id], MAP {'film_id': film_id, 'store_id': store_id}
          FROM inventory
UNION ALL SELECT 'payment', [payment_id],
                 MAP {'customer_id': customer_id, 'rental_id': rental_id, 'staff_id': staff_id}
          FROM payment
UNION ALL SELECT 'rental', [rental_id],
                 MAP {'customer_id': customer_id, 'inventory_id': inventory_id,
                      'staff_id': staff_id}
          FROM rental
UNION ALL SELECT 'renter', [customer_id], MAP {'address_id': address_id, 'store_id': store_id}
          FROM renter
UNION ALL SELECT 'staff', [staff_id], MAP {'address_id': address_id, 'store_id': store_id}
          FROM staff
UNION ALL SELECT 'store', [store_id],
                 MAP {'address_id': address_id, 'manager_staff_id': manager_staff_id}
          FROM store
