WITH merged AS (SELECT * EXCLUDE (file_name, line_no, dumped) FROM ${jobs/newest_rentals})
SELECT merged.*, CASE WHEN rental.rental_id IS NULL THEN 'inserted'
                      WHEN merged IS DISTINCT FROM rental THEN 'updated'
                      ELSE 'unchanged' END AS action
FROM merged LEFT JOIN rental ON rental.rental_id = merged.rental_id
