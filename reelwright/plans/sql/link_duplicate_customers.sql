WITH RECURSIVE traits AS (
    SELECT customer_id, [lower(trim(email, ' '))] AS trait FROM renter WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id,
           [lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), address_id::VARCHAR]
    FROM renter
),
links AS (
    SELECT a.customer_id AS member, b.customer_id AS other FROM traits a JOIN traits b USING (trait)
),
reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM renter
    UNION
    SELECT customer_id, other FROM reached JOIN links USING (member)
)
SELECT customer_id, min(member) AS kept_customer_id, count(*) AS group_size
FROM reached
GROUP BY ALL
