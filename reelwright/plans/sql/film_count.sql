SELECT total_films FROM ${plans/total_films}
