WITH RECURSIVE all_rows AS ${plans/all_rows},
pointers AS (
    SELECT table_name, key, parent_table, [holds[child_column]] AS parent_key
    FROM all_rows JOIN ${plans/foreign_keys} ON child_table = table_name
),
removed (table_name, key, wave) USING KEY (table_name, key) AS (
    SELECT DISTINCT table_name, key, 1
    FROM pointers p
    ANTI JOIN all_rows r ON r.table_name = p.parent_table AND r.key = p.parent_key
    UNION ALL
    SELECT DISTINCT p.table_name, p.key, r.wave + 1
    FROM pointers p
    JOIN removed r ON r.table_name = p.parent_table AND r.key = p.parent_key
    ANTI JOIN recurring.removed gone ON gone.table_name = p.table_name AND gone.key = p.key
)
SELECT table_name, row_count AS rows_before, count(*) FILTER (wave = 1) AS direct_orphans,
       row_count - count(wave) AS rows_after, coalesce(max(wave), 0) AS last_round
FROM ${plans/table_sizes} LEFT JOIN removed USING (table_name)
GROUP BY table_name, row_count
