SELECT rental_id, customer_id, rental_date, rental_rate,
       greatest(date_sub('day', rental_date, return_date) - rental_duration, 0) AS late_fee
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
