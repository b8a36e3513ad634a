SELECT * FROM (VALUES
    ('film_actor', 'actor_id', 'actor'),
    ('film_actor', 'film_id', 'film'),
    ('film_category', 'film_id', 'film'),
    ('inventory', 'film_id', 'film'),
    ('inventory', 'store_id', 'store'),
    ('payment', 'customer_id', 'renter'),
    ('payment', 'rental_id', 'rental'),
    ('payment', 'staff_id', 'staff'),
    ('rental', 'customer_id', 'renter'),
    ('rental', 'inventory_id', 'inventory'),
    ('rental', 'staff_id', 'staff'),
    ('renter', 'address_id', 'address'),
    ('renter', 'store_id', 'store'),
    ('staff', 'address_id', 'address'),
    ('staff', 'store_id', 'store'),
    ('store', 'address_id', 'address'),
    ('store', 'manager_staff_id', 'staff')
) AS foreign_keys (child_table, child_column, parent_table)
