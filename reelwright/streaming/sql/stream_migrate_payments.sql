SELECT * FROM payment
