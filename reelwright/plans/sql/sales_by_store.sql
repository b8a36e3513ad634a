WITH sales AS (
    SELECT store_id, sum(amount)::DECIMAL(18, 2) AS total_sales
    FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
    GROUP BY ALL
)
SELECT s.store_id, city || ',' || country AS store, first_name || ' ' || last_name AS manager,
       total_sales
FROM sales
JOIN store s USING (store_id)
JOIN address USING (address_id)
JOIN staff ON staff_id = manager_staff_id
ORDER BY country, city, s.store_id
