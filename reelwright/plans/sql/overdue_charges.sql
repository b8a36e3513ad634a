SELECT rental_id, customer_id, film_id,
       rental_date + to_days(rental_duration) AS due_date,
       date_sub('day', due_date, TIMESTAMP '2025-01-01') AS days_overdue,
       days_overdue::DECIMAL(18, 2) AS late_fee,
       if(days_overdue > 2 * rental_duration, replacement_cost, 0)::DECIMAL(18, 2)
           AS replacement_charge
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE return_date IS NULL AND due_date < TIMESTAMP '2025-01-01'
