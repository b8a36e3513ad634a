SELECT film_id, title, unnest(words) AS word, generate_subscripts(words, 1)::INTEGER AS position
FROM (
    SELECT *, regexp_extract_all(lower(title || ' ' || coalesce(description, '')),
                                 '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM film
)
