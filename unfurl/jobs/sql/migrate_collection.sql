-- Rows written per model table by one migration into empty targets.
WITH lines AS (SELECT e FROM (SELECT unnest(child_table_1) AS e FROM order_docs) WHERE e IS NOT NULL)
SELECT 'purchase_order' AS table_id, count(*) AS rows_written FROM order_docs
UNION ALL SELECT 'purchase_order.child_table_1', count(*) FROM lines
UNION ALL SELECT 'purchase_order.child_table_2', count(*)
FROM (SELECT unnest(child_table_2) AS e FROM order_docs) WHERE e IS NOT NULL
UNION ALL SELECT 'purchase_order.child_table_1.charges', count(*)
FROM (SELECT unnest(e.charges) AS c FROM lines) WHERE c IS NOT NULL
UNION ALL SELECT 'system_table_1', count(*)
FROM (SELECT unnest(system_table_1) AS e FROM order_docs) WHERE e IS NOT NULL
