SELECT count(*) AS staff_rows,
       count(*) - count(password) AS passwords_missing_before,
       count(*) AS passwords_changed,
       ${jobs/new_store_id} AS new_store_id,
       (SELECT count(*) + 1 FROM store) AS stores_after,
       (SELECT count(*) FROM inventory) AS copies_transferred,
       if(EXISTS (FROM inventory), 'transferred', 'empty') AS status
FROM staff
