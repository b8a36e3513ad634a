WITH films AS (
    SELECT store_id, film_id, title, count(DISTINCT rental_id) AS total_rentals,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_sales
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    LEFT JOIN payment USING (rental_id)
    GROUP BY ALL
)
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY total_rentals DESC, film_id))::INTEGER
           AS position,
       film_id, title, total_rentals, total_sales
FROM films
QUALIFY position <= 10
