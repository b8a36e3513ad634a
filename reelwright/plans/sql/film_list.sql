WITH named AS (SELECT actor_id, first_name || ' ' || last_name AS entry FROM actor)
SELECT film_id AS fid, title, description, category_name AS category, rental_rate AS price,
       length, rating, string_agg(entry, ', ' ORDER BY entry) AS actors
FROM film JOIN film_category USING (film_id) JOIN film_actor USING (film_id)
JOIN named USING (actor_id)
GROUP BY ALL
