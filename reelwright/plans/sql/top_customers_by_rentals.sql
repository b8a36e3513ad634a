SELECT customer_id, first_name, last_name, count(*) AS rental_count
FROM rental LEFT JOIN renter USING (customer_id)
GROUP BY ALL
ORDER BY rental_count DESC, customer_id
LIMIT 10
