SELECT inventory_id, count(*) AS rentals, count(*) - count(return_date) AS open_rentals,
       count(*) = count(return_date) AS in_stock,
       first(customer_id ORDER BY rental_id) FILTER (return_date IS NULL) AS held_by,
       max(rental_date) AS last_rental_date,
       last(customer_id ORDER BY rental_date, rental_id) AS last_customer_id
FROM rental
GROUP BY inventory_id
