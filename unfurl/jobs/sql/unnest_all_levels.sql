-- Non-NULL elements of every array of records, level by level.
WITH lines AS (SELECT e FROM (SELECT unnest(child_table_1) AS e FROM order_docs) WHERE e IS NOT NULL)
SELECT '_watchers' AS array_path, 1 AS depth, count(*) AS n_rows
FROM (SELECT unnest(_watchers) AS e FROM order_docs) WHERE e IS NOT NULL
UNION ALL SELECT 'child_table_1', 1, count(*) FROM lines
UNION ALL SELECT 'child_table_1.charges', 2, count(*)
FROM (SELECT unnest(e.charges) AS c FROM lines) WHERE c IS NOT NULL
UNION ALL SELECT 'child_table_2', 1, count(*)
FROM (SELECT unnest(child_table_2) AS e FROM order_docs) WHERE e IS NOT NULL
UNION ALL SELECT 'system_table_1', 1, count(*)
FROM (SELECT unnest(system_table_1) AS e FROM order_docs) WHERE e IS NOT NULL
