-- Text values longer than their target column's declared bound.
WITH lines AS (SELECT e, doc FROM (SELECT unnest(child_table_1) AS e, _id AS doc FROM order_docs) WHERE e IS NOT NULL),
notes AS (SELECT e, doc FROM (SELECT unnest(child_table_2) AS e, _id AS doc FROM order_docs) WHERE e IS NOT NULL),
audit AS (SELECT e FROM (SELECT unnest(system_table_1) AS e FROM order_docs) WHERE e IS NOT NULL),
charges AS (SELECT c, line_id FROM (SELECT unnest(e.charges) AS c, e._id AS line_id FROM lines) WHERE c IS NOT NULL),
found AS (
  SELECT 'purchase_order' AS table_id, 'status' AS column_name, _id, length(status) AS n, 16 AS bound FROM order_docs
  UNION ALL SELECT 'purchase_order', 'Description', _id, length(description), 4000 FROM order_docs
  UNION ALL SELECT 'purchase_order.child_table_1', '_parent_id', e._id, length(doc), 24 FROM lines
  UNION ALL SELECT 'purchase_order.child_table_1', 'sku', e._id, length(e.sku), 16 FROM lines
  UNION ALL SELECT 'purchase_order.child_table_2', '_parent_id', e._id, length(doc), 24 FROM notes
  UNION ALL SELECT 'purchase_order.child_table_2', 'note', e._id, length(e.note), 2000 FROM notes
  UNION ALL SELECT 'system_table_1', 'action', e._id, length(e.action), 32 FROM audit
  UNION ALL SELECT 'purchase_order.child_table_1.charges', 'kind', line_id, length(c.kind), 16 FROM charges)
SELECT table_id, column_name, _id, CAST(n AS INTEGER) AS length FROM found WHERE n > bound
