SELECT count(*) AS total_short_film_rentals FROM ${plans/rentals_of_short_films}
