SELECT payment_id,
       min(payment_id) OVER (PARTITION BY customer_id, staff_id, rental_id, amount, payment_date)
           AS first_payment_id,
       customer_id, staff_id, rental_id, amount, payment_date
FROM payment
QUALIFY payment_id <> first_payment_id
