SELECT ${plans/short_film_count} AS short_films,
       ${plans/short_film_rentals} AS total_short_film_rentals
