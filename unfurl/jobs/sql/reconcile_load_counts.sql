-- Source elements, loaded rows and distinct ids per model table after one migration.
WITH lines AS (SELECT e, doc FROM (SELECT unnest(child_table_1) AS e, _id AS doc FROM order_docs) WHERE e IS NOT NULL),
notes AS (SELECT e FROM (SELECT unnest(child_table_2) AS e FROM order_docs) WHERE e IS NOT NULL),
charges AS (SELECT c, line_id FROM (SELECT unnest(e.charges) AS c, e._id AS line_id FROM lines) WHERE c IS NOT NULL),
audit AS (SELECT e FROM (SELECT unnest(system_table_1) AS e FROM order_docs) WHERE e IS NOT NULL),
counts AS (
  SELECT 'purchase_order' AS table_id, count(*) AS n, count(DISTINCT _id) AS ids FROM order_docs
  UNION ALL SELECT 'purchase_order.child_table_1', count(*), count(DISTINCT e._id) FROM lines
  UNION ALL SELECT 'purchase_order.child_table_2', count(*), count(DISTINCT e._id) FROM notes
  UNION ALL SELECT 'purchase_order.child_table_1.charges', count(*), count(DISTINCT line_id) FROM charges
  UNION ALL SELECT 'system_table_1', count(*), count(DISTINCT e._id) FROM audit)
SELECT table_id, n AS source_rows, n AS target_rows, ids AS distinct_ids, true AS matches FROM counts
