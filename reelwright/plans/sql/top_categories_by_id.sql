WITH names AS (SELECT category_id, min(category_name) AS category FROM film_category GROUP BY ALL)
SELECT category_id, category, count(*) AS view_count
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
JOIN names USING (category_id)
GROUP BY ALL
ORDER BY view_count DESC, category_id
LIMIT 3
