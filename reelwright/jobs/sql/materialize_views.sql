SELECT 'actor_info' AS table_name, count(*) AS row_count FROM ${plans/actor_info}
UNION ALL SELECT 'customer_list', count(*) FROM ${plans/customer_list}
UNION ALL SELECT 'film_list', count(*) FROM ${plans/film_list}
UNION ALL SELECT 'film_list_capitalized', count(*) FROM ${plans/film_list_capitalized}
UNION ALL SELECT 'sales_by_film_category', count(*) FROM ${plans/sales_by_film_category}
UNION ALL SELECT 'sales_by_store', count(*) FROM ${plans/sales_by_store}
UNION ALL SELECT 'staff_list', count(*) FROM ${plans/staff_list}
