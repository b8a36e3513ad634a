SELECT film_id, title, count(*) AS hits,
       (SELECT count(*) FROM ${plans/film_in_stock} c WHERE c.film_id = w.film_id)
           AS copies_in_stock
FROM ${plans/film_words} w
WHERE word IN ('vault', 'night')
GROUP BY film_id, title
HAVING count(DISTINCT word) = 2
