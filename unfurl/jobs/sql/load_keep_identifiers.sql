-- Stored table and column names equal the definitions exactly.
SELECT DISTINCT table_id, ordinal, column_name FROM target_columns
