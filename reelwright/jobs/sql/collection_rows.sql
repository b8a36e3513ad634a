-- Every row of the five tables that dumps change and of every view, with its key and its content.
SELECT 'film' AS collection, film_id::VARCHAR AS key, t::VARCHAR AS content FROM film t
UNION ALL SELECT 'payment', payment_id::VARCHAR, t::VARCHAR FROM payment t
UNION ALL SELECT 'renter', customer_id::VARCHAR, t::VARCHAR FROM renter t
UNION ALL SELECT 'staff', staff_id::VARCHAR, t::VARCHAR FROM staff t
UNION ALL SELECT 'rental', rental_id::VARCHAR, t::VARCHAR FROM ${jobs/migrate_rentals} t
UNION ALL FROM ${jobs/view_rows}
