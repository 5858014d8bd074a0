-- Both sibling arrays unnested from the document.
SELECT 'child_table_1' AS array_path, e._id, _parent_id
FROM (SELECT unnest(child_table_1) AS e, _id AS _parent_id FROM order_docs) WHERE e IS NOT NULL
UNION ALL
SELECT 'child_table_2' AS array_path, e._id, _parent_id
FROM (SELECT unnest(child_table_2) AS e, _id AS _parent_id FROM order_docs) WHERE e IS NOT NULL
