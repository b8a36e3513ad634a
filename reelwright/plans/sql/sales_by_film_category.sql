SELECT category_name AS category, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM payment
JOIN rental USING (rental_id)
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
GROUP BY ALL
ORDER BY total_sales DESC, category
