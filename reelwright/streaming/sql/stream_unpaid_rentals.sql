SELECT rental_id, customer_id, rental_date, rental_date + INTERVAL 168 HOUR AS pay_by
FROM rental r
WHERE NOT EXISTS (
    FROM payment p
    WHERE p.rental_id = r.rental_id AND amount > 0
      AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 168 HOUR
)
