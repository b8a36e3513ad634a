-- Every row of every view, with its key and its whole content as text.
SELECT 'actor_info' AS view_name, actor_id::VARCHAR AS key, v::VARCHAR AS content
FROM ${plans/actor_info} v
UNION ALL SELECT 'customer_list', id::VARCHAR, v::VARCHAR FROM ${plans/customer_list} v
UNION ALL SELECT 'film_list', fid || ' ' || category, v::VARCHAR FROM ${plans/film_list} v
UNION ALL SELECT 'film_list_capitalized', fid || ' ' || category, v::VARCHAR
          FROM ${plans/film_list_capitalized} v
UNION ALL SELECT 'sales_by_film_category', category, v::VARCHAR
          FROM ${plans/sales_by_film_category} v
UNION ALL SELECT 'sales_by_store', store_id::VARCHAR, v::VARCHAR FROM ${plans/sales_by_store} v
UNION ALL SELECT 'staff_list', id::VARCHAR, v::VARCHAR FROM ${plans/staff_list} v
