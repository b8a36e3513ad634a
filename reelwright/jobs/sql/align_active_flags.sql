SELECT * REPLACE (
    if(active = activebool::INTEGER, last_update, TIMESTAMP '2025-02-15') AS last_update,
    activebool::INTEGER AS active
)
FROM renter
