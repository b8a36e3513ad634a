WITH charged AS (
    SELECT customer_id, last_day(rental_date) AS month_end, sum(rental_rate + late_fee) AS due
    FROM ${plans/rental_charges}
    GROUP BY ALL
),
paid AS (
    SELECT customer_id, last_day(payment_date) AS month_end, sum(amount) AS received
    FROM payment
    GROUP BY ALL
),
months AS (
    SELECT customer_id, month_end,
           coalesce(due, 0)::DECIMAL(18, 2) AS charges,
           coalesce(received, 0)::DECIMAL(18, 2) AS payments
    FROM charged FULL JOIN paid USING (customer_id, month_end)
)
SELECT *, (sum(charges - payments) OVER (PARTITION BY customer_id ORDER BY month_end))
              ::DECIMAL(18, 2) AS closing_balance
FROM months
