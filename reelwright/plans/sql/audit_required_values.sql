WITH filled AS (
    SELECT 'actor' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM actor
    UNION ALL BY NAME
    SELECT 'address' AS table_name, count(*) AS rows_checked,
           count(COLUMNS(* EXCLUDE (address2, postal_code)))
    FROM address
    UNION ALL BY NAME
    SELECT 'film' AS table_name, count(*) AS rows_checked,
           count(COLUMNS(* EXCLUDE (description, release_year, length, rating, special_features)))
    FROM film
    UNION ALL BY NAME
    SELECT 'film_actor' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM film_actor
    UNION ALL BY NAME
    SELECT 'film_category' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM film_category
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM inventory
    UNION ALL BY NAME
    SELECT 'payment' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM payment
    UNION ALL BY NAME
    SELECT 'rental' AS table_name, count(*) AS rows_checked,
           count(COLUMNS(* EXCLUDE (return_date)))
    FROM rental
    UNION ALL BY NAME
    SELECT 'renter' AS table_name, count(*) AS rows_checked,
           count(COLUMNS(* EXCLUDE (email, last_update, active)))
    FROM renter
    UNION ALL BY NAME
    SELECT 'staff' AS table_name, count(*) AS rows_checked,
           count(COLUMNS(* EXCLUDE (email, password, picture)))
    FROM staff
    UNION ALL BY NAME
    SELECT 'store' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM store
)
SELECT table_name, column_name, rows_checked, rows_checked - present AS null_rows
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, rows_checked))))
