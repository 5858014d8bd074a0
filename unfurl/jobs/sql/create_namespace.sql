-- A fresh namespace holds no tables; the definitions plan one table per id.
SELECT 'doc_warehouse' AS namespace, CAST(0 AS BIGINT) AS table_count, count(DISTINCT table_id) AS planned_tables FROM target_columns
