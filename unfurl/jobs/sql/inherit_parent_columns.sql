-- Audit entries with the document id and creator appended.
SELECT e._id, e.action, _parent_id, _parent_created_by
FROM (SELECT unnest(system_table_1) AS e, _id AS _parent_id, _created_by AS _parent_created_by FROM order_docs)
WHERE e IS NOT NULL
