SELECT inventory_id,
       (SELECT customer_id FROM rental r
        WHERE r.inventory_id = i.inventory_id AND return_date IS NULL
        ORDER BY rental_id LIMIT 1) AS customer_id
FROM inventory i
