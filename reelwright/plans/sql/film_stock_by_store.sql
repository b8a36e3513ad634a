SELECT film_id, store_id,
       coalesce(list(inventory_id ORDER BY inventory_id) FILTER (in_stock), []) AS in_stock_ids,
       coalesce(list(inventory_id ORDER BY inventory_id) FILTER (NOT in_stock), []) AS on_loan_ids
FROM ${plans/inventory_in_stock}
GROUP BY ALL
