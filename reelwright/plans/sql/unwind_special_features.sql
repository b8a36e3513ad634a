WITH listed AS (SELECT film_id, unnest(special_features) AS feature FROM film)
SELECT feature, count(*) AS mentions, count(DISTINCT film_id) AS films,
       (SELECT count(*)
        FROM rental JOIN inventory USING (inventory_id)
        WHERE film_id IN (SELECT film_id FROM listed WHERE feature = l.feature)) AS rentals
FROM listed l
WHERE feature IS NOT NULL
GROUP BY feature
