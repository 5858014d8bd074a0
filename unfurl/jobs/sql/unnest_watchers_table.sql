SELECT w._id AS _id, w.Name AS Name, w.Kind AS Kind, CASE WHEN length(doc_id) <= 24 THEN doc_id END AS _parent_id
FROM (SELECT unnest(_watchers) AS w, _id AS doc_id FROM order_docs)
WHERE w IS NOT NULL
