SELECT routine, id, film_id, store_id, in_stock, holder_id, balance
FROM (
    SELECT 'inventory_in_stock' AS routine, inventory_id AS id, in_stock
    FROM ${plans/inventory_in_stock}
    UNION ALL BY NAME
    SELECT 'inventory_held_by_customer' AS routine, inventory_id AS id, customer_id AS holder_id
    FROM ${plans/inventory_held_by_customer}
    UNION ALL BY NAME
    SELECT 'film_in_stock' AS routine, inventory_id AS id, film_id, store_id
    FROM ${plans/film_in_stock}
    UNION ALL BY NAME
    SELECT 'film_not_in_stock' AS routine, inventory_id AS id, film_id, store_id
    FROM ${plans/film_not_in_stock}
    UNION ALL BY NAME
    SELECT 'get_customer_balance' AS routine, customer_id AS id, balance
    FROM ${plans/customer_balance}
    UNION ALL BY NAME
    SELECT 'rewards_report' AS routine, customer_id AS id FROM ${plans/rewards_report}
)
