-- Rows written per model table from the parsed export lines, plus the broken lines.
WITH good AS (
  SELECT json_transform(raw, '{"child_table_1": [{"_id": "VARCHAR", "charges": [{"kind": "VARCHAR"}]}],
                               "child_table_2": [{"_id": "VARCHAR"}], "system_table_1": [{"_id": "VARCHAR"}]}') AS d
  FROM order_doc_json
  WHERE NOT regexp_full_match(raw, '\s*') AND json_valid(raw) AND json_type(raw) = 'OBJECT'),
lines AS (SELECT e FROM (SELECT unnest(d.child_table_1) AS e FROM good) WHERE e IS NOT NULL)
SELECT 'purchase_order' AS table_id, count(*) AS rows_written FROM good
UNION ALL SELECT 'purchase_order.child_table_1', count(*) FROM lines
UNION ALL SELECT 'purchase_order.child_table_2', count(*) FROM (SELECT unnest(d.child_table_2) AS e FROM good) WHERE e IS NOT NULL
UNION ALL SELECT 'purchase_order.child_table_1.charges', count(*) FROM (SELECT unnest(e.charges) AS c FROM lines) WHERE c IS NOT NULL
UNION ALL SELECT 'system_table_1', count(*) FROM (SELECT unnest(d.system_table_1) AS e FROM good) WHERE e IS NOT NULL
UNION ALL SELECT '_quarantine', count(*) FROM order_doc_json
WHERE regexp_full_match(raw, '\s*') OR NOT json_valid(raw) OR json_type(raw) <> 'OBJECT'
