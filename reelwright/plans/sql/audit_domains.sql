WITH rules (table_name, column_name, longest) AS (VALUES
    ('actor', 'first_name', 45), ('actor', 'last_name', 45),
    ('address', 'address', 50), ('address', 'address2', 50), ('address', 'district', 20),
    ('address', 'postal_code', 10), ('address', 'phone', 20),
    ('address', 'city', 50), ('address', 'country', 50),
    ('film', 'title', 255), ('film', 'rating', NULL), ('film', 'release_year', NULL),
    ('film_category', 'category_name', 25),
    ('renter', 'first_name', 45), ('renter', 'last_name', 45), ('renter', 'email', 50),
    ('staff', 'first_name', 45), ('staff', 'last_name', 45), ('staff', 'email', 50),
    ('staff', 'username', 16), ('staff', 'password', 40)
)
SELECT table_name, column_name, count(cells.column_name) AS rows_checked,
       count(cells.column_name) - count(value) AS null_rows,
       count(*) FILTER (CASE column_name
           WHEN 'rating' THEN value NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
           WHEN 'release_year' THEN value::INTEGER NOT BETWEEN 1901 AND 2155
           ELSE length(value) > longest
       END) AS violations
FROM rules LEFT JOIN ${plans/all_cells} cells USING (table_name, column_name)
GROUP BY table_name, column_name
