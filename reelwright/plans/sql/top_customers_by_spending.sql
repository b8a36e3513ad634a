WITH leaders AS (
    SELECT customer_id, sum(amount)::DECIMAL(18, 2) AS total_spent
    FROM payment
    GROUP BY ALL
    ORDER BY total_spent DESC, customer_id
    LIMIT 10
)
SELECT customer_id, first_name, last_name, store_id, total_spent
FROM leaders JOIN renter USING (customer_id)
ORDER BY total_spent DESC, customer_id
