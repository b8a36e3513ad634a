SELECT film_id, word AS term, list(position ORDER BY position) AS positions
FROM ${plans/film_words}
WHERE word NOT IN ('a', 'an', 'and', 'at', 'by', 'for', 'in', 'is', 'it', 'not', 'of', 'on', 'or',
                   'over', 's', 'the', 'to', 'when', 'with')
GROUP BY ALL
