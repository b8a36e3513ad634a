SELECT * FROM renter
WHERE customer_id IN (
    SELECT customer_id FROM payment
    WHERE year(payment_date) = 2024 AND month(payment_date) = 10
    GROUP BY customer_id
    HAVING count(*) > 2 AND sum(amount) > 8.97
)
