SELECT table_name, 'table' AS kind, row_count, row_count > 0 AS written FROM ${plans/table_sizes}
UNION ALL
SELECT table_name, 'view', row_count, row_count > 0 FROM ${jobs/materialize_views}
