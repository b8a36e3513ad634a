SELECT country, date_trunc('month', payment_date)::DATE AS month_start,
       last_day(payment_date) AS month_end, count(*) AS payments,
       count(DISTINCT payment.customer_id) AS customers,
       sum(amount)::DECIMAL(18, 2) AS total_sales
FROM payment
LEFT JOIN rental USING (rental_id)
LEFT JOIN inventory USING (inventory_id)
LEFT JOIN store USING (store_id)
LEFT JOIN address USING (address_id)
GROUP BY ALL
