SELECT * REPLACE (create_date::TIMESTAMP AS create_date) FROM renter
