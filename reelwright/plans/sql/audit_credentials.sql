SELECT staff_id, first_name, last_name, password, password IS NOT NULL AS has_password,
       if(has_password, count(*) OVER (PARTITION BY password) - 1, 0) AS shared_with
FROM staff
