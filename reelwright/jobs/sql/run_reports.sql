WITH lines (report, id, label, value) AS (
    SELECT 'A', NULL::BIGINT, 'films', total_films FROM ${plans/total_films}
    UNION ALL SELECT 'A', NULL, 'inventory', total_inventory FROM ${plans/total_films}
    UNION ALL SELECT 'B', store_id, NULL, films_per_store FROM ${plans/films_per_location}
    UNION ALL SELECT 'C', actor_id, first_name || ' ' || last_name, film_count
              FROM ${plans/top_actors}
    UNION ALL SELECT 'D', staff_id, first_name || ' ' || last_name, total_revenue
              FROM ${plans/revenue_per_staff}
    UNION ALL SELECT 'E', customer_id, first_name || ' ' || last_name, rental_count
              FROM ${plans/top_customers_by_rentals}
    UNION ALL SELECT 'F', customer_id, first_name || ' ' || last_name, total_spent
              FROM ${plans/top_customers_by_spending}
    UNION ALL SELECT 'G', film_id, title, total_rentals FROM ${plans/most_watched_movies}
    UNION ALL SELECT 'H', NULL, category, total_rentals FROM ${plans/top_categories}
    UNION ALL SELECT 'I', id, name, NULL FROM ${plans/customer_view}
)
SELECT report,
       row_number() OVER (
           PARTITION BY report ORDER BY if(report IN ('A', 'B'), 0, value) DESC, id, label
       ) AS position,
       id, label, value::DECIMAL(18, 2) AS value
FROM lines
