WITH loans AS (
    SELECT store_id, rental_date::DATE AS begun,
           if(return_date < rental_date, rental_date, return_date)::DATE AS ended
    FROM rental JOIN inventory USING (inventory_id)
),
days AS (SELECT DISTINCT store_id, unnest([begun, ended]) AS day FROM loans)
SELECT store_id, day,
       count(*) FILTER (begun = day) AS loans_begun,
       count(*) FILTER (ended = day) AS loans_ended,
       count(*) FILTER (ended IS NULL OR ended > day) AS on_loan
FROM days JOIN loans USING (store_id)
WHERE day BETWEEN begun AND coalesce(ended, day)
GROUP BY store_id, day
