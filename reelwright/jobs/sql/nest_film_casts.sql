WITH numbered AS (
    SELECT film_id, struct_pack(actor_id, first_name, last_name) AS entry,
           row_number() OVER (PARTITION BY film_id ORDER BY first_name, last_name, actor_id) AS n
    FROM film_actor JOIN actor USING (actor_id)
)
SELECT film_id, title, coalesce((n + 999) // 1000, 1)::INTEGER AS page,
       coalesce(list(entry ORDER BY n) FILTER (n > 0), []) AS actors
FROM film LEFT JOIN numbered USING (film_id)
GROUP BY film_id, title, page
