SELECT staff_id, first_name, last_name,
       sum(amount)::DECIMAL(18, 2) AS total_revenue,
       '$' || sum(amount)::DECIMAL(18, 2) AS revenue_text
FROM payment LEFT JOIN staff USING (staff_id)
GROUP BY ALL
ORDER BY total_revenue DESC, staff_id
