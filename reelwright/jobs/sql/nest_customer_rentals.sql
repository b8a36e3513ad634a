WITH numbered AS (
    SELECT customer_id, struct_pack(rental_id, inventory_id, rental_date, return_date) AS entry,
           row_number() OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS n
    FROM rental
)
SELECT customer_id, coalesce((n + 999) // 1000, 1)::INTEGER AS page,
       count(n)::INTEGER AS rental_count,
       coalesce(list(entry ORDER BY n) FILTER (n > 0), []) AS rentals
FROM renter LEFT JOIN numbered USING (customer_id)
GROUP BY customer_id, page
