SELECT inventory_id, film_id, store_id AS old_store_id,
       ${jobs/new_store_id} AS store_id, last_update
FROM inventory
