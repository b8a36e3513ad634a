WITH received AS (
    SELECT rental_id, sum(amount) AS total,
           count(*) - count(DISTINCT (customer_id, staff_id, amount, payment_date)) AS repeats
    FROM payment
    GROUP BY ALL
)
SELECT rental_id, customer_id,
       (rental_rate + late_fee)::DECIMAL(18, 2) AS charged,
       coalesce(total, 0)::DECIMAL(18, 2) AS paid,
       CASE WHEN total IS NULL THEN 'unpaid' WHEN paid < charged THEN 'underpaid'
            ELSE 'overpaid' END AS status,
       coalesce(repeats, 0) AS repeated_payments
FROM ${plans/rental_charges} LEFT JOIN received USING (rental_id)
WHERE charged <> paid
