SELECT (SELECT count(*) FROM film) AS total_films,
       (SELECT count(*) FROM inventory) AS total_inventory
