WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY inventory_id) AS n FROM inventory
)
SELECT film_id, title, coalesce((n + 999) // 1000, 1)::INTEGER AS page,
       coalesce(list(struct_pack(inventory_id, store_id) ORDER BY n) FILTER (n > 0), []) AS copies
FROM film LEFT JOIN numbered USING (film_id)
GROUP BY film_id, title, page
