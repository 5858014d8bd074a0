-- Stored column types of the created, empty targets.
SELECT table_id, ordinal, column_name,
       CASE WHEN lower(target_type) LIKE 'varchar%' OR lower(target_type) = 'object' THEN 'string'
            WHEN lower(target_type) LIKE 'number%'
              THEN 'decimal(' || regexp_extract(target_type, '\((\d+)\s*,\s*(\d+)\)', 1) || ',' || regexp_extract(target_type, '\((\d+)\s*,\s*(\d+)\)', 2) || ')'
            WHEN lower(target_type) LIKE 'timestamp_ntz%' THEN 'timestamp_ntz' END AS spark_type,
       CASE WHEN lower(target_type) LIKE 'varchar%' THEN CAST(regexp_extract(target_type, '\((\d+)\)', 1) AS INTEGER) END AS max_length,
       true AS nullable, CAST(0 AS BIGINT) AS row_count
FROM (SELECT DISTINCT table_id, ordinal, column_name, target_type FROM target_columns)
