SELECT customer_id, date_trunc('month', payment_date)::DATE AS month_start,
       count(*) AS purchases, sum(amount)::DECIMAL(18, 2) AS total_paid
FROM payment JOIN renter USING (customer_id)
GROUP BY customer_id, month_start
HAVING purchases > 2 AND total_paid > 8.97
