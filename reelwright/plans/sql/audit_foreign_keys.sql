WITH all_rows AS ${plans/all_rows}
SELECT child_table, child_column, parent_table, count(child.key) AS child_rows,
       count(child.key) - count(parent.key) AS orphan_rows,
       count(DISTINCT child.holds[child_column]) - count(DISTINCT parent.key) AS missing_keys
FROM ${plans/foreign_keys}
LEFT JOIN all_rows child ON child.table_name = child_table
LEFT JOIN all_rows parent
       ON parent.table_name = parent_table AND parent.key[1] = child.holds[child_column]
GROUP BY ALL
