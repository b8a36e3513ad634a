SELECT staff_id, first_name, last_name, count(*) AS bookings,
       sum(amount)::DECIMAL(18, 2) AS total_revenue, max(payment_date) AS last_payment
FROM (SELECT DISTINCT * EXCLUDE (payment_id) FROM payment) LEFT JOIN staff USING (staff_id)
GROUP BY ALL
