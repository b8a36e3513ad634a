SELECT film_id, title, count(*) AS view_count,
       row_number() OVER (ORDER BY count(*) DESC, film_id) AS position
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
GROUP BY film_id, title
