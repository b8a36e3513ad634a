SELECT actor_id, first_name, last_name, count(*) AS film_count
FROM film_actor LEFT JOIN actor USING (actor_id)
GROUP BY ALL
ORDER BY film_count DESC, actor_id
LIMIT 10
