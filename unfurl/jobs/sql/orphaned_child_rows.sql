WITH deleted AS (
  SELECT doc_id FROM doc_changes WHERE op = 'delete' OR full_doc IS NOT NULL
  GROUP BY doc_id HAVING arg_max(op, (cluster_ts, event_id)) = 'delete'),
lines AS (SELECT _id, unnest(child_table_1) AS line FROM order_docs),
elements AS (
  SELECT 'purchase_order.child_table_1' AS table_id, _id FROM lines WHERE line IS NOT NULL
  UNION ALL SELECT 'purchase_order.child_table_1.charges', _id FROM
    (SELECT _id, unnest(line.charges) AS charge FROM lines WHERE line IS NOT NULL) WHERE charge IS NOT NULL
  UNION ALL SELECT 'purchase_order.child_table_2', _id FROM
    (SELECT _id, unnest(child_table_2) AS note FROM order_docs) WHERE note IS NOT NULL
  UNION ALL SELECT 'system_table_1', _id FROM
    (SELECT _id, unnest(system_table_1) AS entry FROM order_docs) WHERE entry IS NOT NULL)
SELECT table_id, _id AS document_id, count(*) AS "rows" FROM elements WHERE _id IN (SELECT doc_id FROM deleted) GROUP BY ALL
