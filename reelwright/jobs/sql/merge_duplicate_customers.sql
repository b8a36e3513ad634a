WITH links AS ${plans/link_duplicate_customers}
SELECT 'renter' AS table_name, count(DISTINCT kept_customer_id) AS row_count,
       count(DISTINCT kept_customer_id) AS customers
FROM links
UNION ALL
SELECT 'rental', count(*), count(DISTINCT coalesce(kept_customer_id, customer_id))
FROM rental LEFT JOIN links USING (customer_id)
UNION ALL
SELECT 'payment', count(*), count(DISTINCT coalesce(kept_customer_id, customer_id))
FROM payment LEFT JOIN links USING (customer_id)
