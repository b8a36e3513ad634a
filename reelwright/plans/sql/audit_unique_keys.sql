WITH dumped AS (SELECT table_name, v FROM ${sources/checked_lines} WHERE reason IS NULL),
keys (table_name, key_columns, key_values) AS (
    SELECT 'actor', 'actor_id', list([actor_id]) FROM actor
    UNION ALL SELECT 'address', 'address_id', list([address_id]) FROM address
    UNION ALL SELECT 'film', 'film_id', list([film_id]) FROM film
    UNION ALL SELECT 'film_actor', 'actor_id,film_id', list([actor_id, film_id]) FROM film_actor
    UNION ALL SELECT 'film_category', 'film_id,category_id', list([film_id, category_id])
              FROM film_category
    UNION ALL SELECT 'inventory', 'inventory_id', list([inventory_id]) FROM inventory
    UNION ALL SELECT 'payment', 'payment_id', list([payment_id]) FROM payment
    UNION ALL SELECT 'rental', 'rental_id', list([rental_id]) FROM rental
    UNION ALL SELECT 'rental', 'rental_date,inventory_id,customer_id',
                     list([epoch_us(rental_date), inventory_id, customer_id]) FROM rental
    UNION ALL SELECT 'renter', 'customer_id', list([customer_id]) FROM renter
    UNION ALL SELECT 'staff', 'staff_id', list([staff_id]) FROM staff
    UNION ALL SELECT 'store', 'store_id', list([store_id]) FROM store
    UNION ALL SELECT 'store', 'manager_staff_id', list([manager_staff_id]) FROM store
    UNION ALL SELECT table_name, if(table_name = 'renter', 'customer', table_name) || '_id',
                     [[v[1]::BIGINT]]
              FROM dumped WHERE table_name <> 'new_film'
    UNION ALL SELECT table_name, 'rental_date,inventory_id,customer_id',
                     [[epoch_us(v[2]::TIMESTAMP), v[3]::BIGINT, v[4]::BIGINT]]
              FROM dumped WHERE table_name = 'rental'
),
occurrences AS (
    SELECT table_name, key_columns, count(key) AS n
    FROM (SELECT *, unnest(coalesce(key_values, [NULL])) AS key FROM keys)
    GROUP BY table_name, key_columns, key
)
SELECT table_name, key_columns, sum(n)::BIGINT AS rows_checked,
       count(*) FILTER (n > 1) AS duplicate_keys,
       (sum(n) - count(*) FILTER (n > 0))::BIGINT AS surplus_rows
FROM occurrences
GROUP BY ALL
