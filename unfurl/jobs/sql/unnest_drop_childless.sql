-- Approval notes with their document id; empty and NULL arrays give nothing.
SELECT e._id, e.note, _parent_id
FROM (SELECT unnest(child_table_2) AS e, _id AS _parent_id FROM order_docs)
WHERE e IS NOT NULL
