SELECT film_id, title,
       ARRAY(SELECT struct_pack(actor_id, first_name, last_name)
             FROM film_actor c LEFT JOIN actor USING (actor_id)
             WHERE c.film_id = f.film_id ORDER BY actor_id) AS actors,
       ARRAY(SELECT struct_pack(category_id, category_name)
             FROM film_category c WHERE c.film_id = f.film_id ORDER BY category_id) AS categories,
       ARRAY(SELECT struct_pack(inventory_id, store_id)
             FROM inventory c WHERE c.film_id = f.film_id ORDER BY inventory_id) AS copies
FROM film f
