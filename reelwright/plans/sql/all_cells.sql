-- Every value of the tables that have value rules, as text.
SELECT 'actor' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM actor)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'address' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM address)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'film' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM film)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'film_category' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM film_category)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'renter' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM renter)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'staff' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM staff)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
