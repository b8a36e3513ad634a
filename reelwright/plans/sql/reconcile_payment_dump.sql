WITH compared AS (
    SELECT file_name, line_no, payment_id, stored.amount AS stored_amount, line.amount,
           list_filter([
               if(line.customer_id <> stored.customer_id, 'customer_id', NULL),
               if(line.staff_id <> stored.staff_id, 'staff_id', NULL),
               if(line.rental_id <> stored.rental_id, 'rental_id', NULL),
               if(line.amount <> stored.amount, 'amount', NULL),
               if(line.payment_date <> stored.payment_date, 'payment_date', NULL)
           ], lambda name: name IS NOT NULL) AS changed_columns
    FROM ${sources/payment_lines} line LEFT JOIN payment stored USING (payment_id)
)
SELECT file_name, line_no, payment_id,
       CASE WHEN stored_amount IS NULL THEN 'new' WHEN changed_columns = [] THEN 'same'
            ELSE 'altered' END AS status,
       changed_columns, (amount - coalesce(stored_amount, 0))::DECIMAL(18, 2) AS amount_difference
FROM compared
