SELECT inventory_id, film_id, store_id FROM ${plans/inventory_in_stock} WHERE in_stock
