WITH pieces AS (
    SELECT DISTINCT actor_id,
           category_name || ': ' || string_agg(title, ', ' ORDER BY title) AS piece
    FROM film_actor JOIN film USING (film_id) JOIN film_category USING (film_id)
    GROUP BY actor_id, category_id, category_name
)
SELECT actor_id, first_name, last_name, string_agg(piece, ', ' ORDER BY piece) AS film_info
FROM actor LEFT JOIN pieces USING (actor_id)
GROUP BY ALL
