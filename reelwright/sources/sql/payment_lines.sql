SELECT file_name, line_no, v[1]::BIGINT AS payment_id, v[2]::BIGINT AS customer_id,
       v[3]::BIGINT AS staff_id, v[4]::BIGINT AS rental_id, v[5]::DECIMAL(5, 2) AS amount,
       v[6]::TIMESTAMP AS payment_date
FROM ${sources/checked_lines}
WHERE table_name = 'payment' AND reason IS NULL
