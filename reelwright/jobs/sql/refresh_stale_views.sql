WITH kept_films AS (SELECT * FROM film WHERE length >= 60 OR length IS NULL),
kept_rentals AS (SELECT * FROM rental ANTI JOIN ${plans/rentals_of_short_films} USING (rental_id)),
refreshed AS (
    WITH film AS (FROM kept_films), rental AS (FROM kept_rentals)
    FROM ${jobs/view_rows}
)
SELECT view_name, rows_frozen,
       (SELECT count(*) FROM refreshed r WHERE r.view_name = views.view_name) AS rows_refreshed,
       count(frozen.content) - count(refreshed.content) AS rows_removed,
       count(*) FILTER (frozen.content <> refreshed.content) AS rows_changed
FROM ${jobs/materialize_views} views (view_name, rows_frozen)
LEFT JOIN ${jobs/view_rows} frozen USING (view_name)
LEFT JOIN refreshed USING (view_name, key)
GROUP BY view_name, rows_frozen
