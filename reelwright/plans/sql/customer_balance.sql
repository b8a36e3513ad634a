WITH charged AS (
    SELECT customer_id, sum(rental_rate) AS rates, sum(late_fee) AS late
    FROM ${plans/rental_charges}
    WHERE rental_date <= TIMESTAMP '2024-07-01'
    GROUP BY ALL
),
paid AS (
    SELECT customer_id, sum(amount) AS received
    FROM payment
    WHERE payment_date <= TIMESTAMP '2024-07-01'
    GROUP BY ALL
)
SELECT customer_id,
       coalesce(rates, 0)::DECIMAL(18, 2) AS rental_fees,
       coalesce(late, 0)::DECIMAL(18, 2) AS late_fees,
       coalesce(received, 0)::DECIMAL(18, 2) AS payments,
       (rental_fees + late_fees - payments)::DECIMAL(18, 2) AS balance
FROM renter LEFT JOIN charged USING (customer_id) LEFT JOIN paid USING (customer_id)
