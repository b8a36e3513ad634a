SELECT customer_id, rental_count FROM ${plans/top_customers_by_rentals}
ORDER BY rental_count DESC, customer_id
