SELECT * REPLACE (coalesce(return_date, TIMESTAMP '2005-05-24') AS return_date) FROM rental
