WITH changes AS (
    SELECT v[1]::BIGINT AS id, last(v ORDER BY exported_at, file_name, line_no) AS w
    FROM ${sources/checked_lines}
    WHERE table_name = 'renter' AND reason IS NULL
    GROUP BY ALL
)
SELECT *, false AS updated FROM renter WHERE customer_id NOT IN (SELECT id FROM changes)
UNION ALL
SELECT id, w[2]::BIGINT, w[3], w[4], w[5], w[6]::BIGINT, w[7] = 't', w[8]::DATE,
       TIMESTAMP '2025-02-15', w[10]::INTEGER, true
FROM changes
WHERE id IN (SELECT customer_id FROM renter)
