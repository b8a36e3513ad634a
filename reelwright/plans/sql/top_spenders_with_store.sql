SELECT customer_id, first_name, last_name, store_id, sum(amount)::DECIMAL(18, 2) AS total_spent
FROM payment JOIN renter USING (customer_id)
WHERE store_id IN (SELECT store_id FROM store)
GROUP BY ALL
ORDER BY total_spent DESC, customer_id
LIMIT 10
