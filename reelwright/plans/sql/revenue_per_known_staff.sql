SELECT staff_id, first_name, last_name, total_revenue AS revenue
FROM ${plans/revenue_per_staff}
WHERE staff_id IN (SELECT staff_id FROM staff)
