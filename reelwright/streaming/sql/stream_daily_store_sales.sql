SELECT store_id, payment_date::DATE AS day, count(*) AS payments,
       sum(amount)::DECIMAL(18, 2) AS total_sales
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
GROUP BY ALL
