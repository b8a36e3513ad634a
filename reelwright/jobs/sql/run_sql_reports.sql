WITH lines (report, id, label, value) AS (
    SELECT 'a', 0, NULL::VARCHAR, total_films FROM ${plans/film_count}
    UNION ALL SELECT 'b', store_id, NULL, films_per_store FROM ${plans/distinct_films_per_store}
    UNION ALL SELECT 'c', actor_id, first_name || ' ' || last_name, film_count
              FROM ${plans/top_known_actors}
    UNION ALL SELECT 'd', staff_id, first_name || ' ' || last_name, revenue
              FROM ${plans/revenue_per_known_staff}
    UNION ALL SELECT 'e', customer_id, NULL, rental_count FROM ${plans/top_customer_ids}
    UNION ALL SELECT 'f', customer_id, first_name || ' ' || last_name, total_spent
              FROM ${plans/top_spenders_with_store}
    UNION ALL SELECT 'g', film_id, title, view_count FROM ${plans/film_view_counts}
    UNION ALL SELECT 'h', category_id, category, view_count FROM ${plans/top_categories_by_id}
    UNION ALL SELECT 'j', staff_id, password, NULL FROM ${plans/password_hashes}
    UNION ALL SELECT 'k', store_id, NULL, total_films FROM ${plans/copies_per_store}
    UNION ALL SELECT 'l', 0, NULL, short_films FROM ${plans/short_film_count}
    UNION ALL SELECT 'm', 0, NULL, total_short_film_rentals FROM ${plans/short_film_rentals}
)
SELECT report, id, label, value::DECIMAL(18, 2) AS value FROM lines
