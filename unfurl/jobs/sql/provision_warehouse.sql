-- One fresh, empty table per target definition.
SELECT table_id, CAST(count(*) AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
FROM (SELECT DISTINCT table_id, ordinal FROM target_columns) GROUP BY table_id
