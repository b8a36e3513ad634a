WITH RECURSIVE actors AS (SELECT actor_id, count(*) AS film_count FROM film_actor GROUP BY ALL),
reached (actor_id, distance) USING KEY (actor_id) AS (
    (SELECT actor_id, 0 FROM actors ORDER BY film_count DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT costar.actor_id, distance + 1
    FROM reached JOIN film_actor own USING (actor_id) JOIN film_actor costar USING (film_id)
    WHERE costar.actor_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT actor_id, film_count, distance FROM actors LEFT JOIN reached USING (actor_id)
