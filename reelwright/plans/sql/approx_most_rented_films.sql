SELECT film_id, count(*) AS approx_rentals, (sum(count(*)) OVER ())::BIGINT AS all_rentals
FROM rental JOIN inventory USING (inventory_id)
GROUP BY film_id
QUALIFY approx_rentals * 1000 >= all_rentals
