WITH numbered AS (
    SELECT actor_id, struct_pack(category_name, category_id, title, film_id) AS entry,
           row_number() OVER (PARTITION BY actor_id ORDER BY entry) AS n
    FROM film_actor JOIN film USING (film_id) JOIN film_category USING (film_id)
)
SELECT actor_id, first_name, last_name, coalesce((n + 999) // 1000, 1)::INTEGER AS page,
       coalesce(list(entry ORDER BY n) FILTER (n > 0), []) AS films
FROM actor LEFT JOIN numbered USING (actor_id)
GROUP BY actor_id, first_name, last_name, page
