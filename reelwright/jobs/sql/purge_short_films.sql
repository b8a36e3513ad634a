SELECT table_name, row_count AS rows_before,
       if(table_name = 'film', ${plans/short_film_count}, ${plans/short_film_rentals})
           AS rows_deleted,
       row_count - if(table_name = 'film', ${plans/short_film_count}, ${plans/short_film_rentals})
           AS rows_after
FROM ${plans/table_sizes}
WHERE table_name IN ('film', 'rental')
