SELECT count(*) FILTER (length < 60) AS short_films FROM film
