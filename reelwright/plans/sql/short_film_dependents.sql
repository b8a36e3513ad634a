SELECT film_id, title,
       (SELECT count(*) FROM inventory c WHERE c.film_id = f.film_id) AS copies,
       (SELECT count(*) FROM film_actor c WHERE c.film_id = f.film_id) AS credits,
       (SELECT count(*) FROM film_category c WHERE c.film_id = f.film_id) AS categories
FROM film f
WHERE length < 60
