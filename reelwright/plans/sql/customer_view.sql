SELECT * FROM ${plans/customer_list}
ORDER BY id
LIMIT 10
