-- Line model id, or the document's where the line's is NULL.
SELECT e._id, coalesce(e._model_id, doc_model_id) AS _model_id
FROM (SELECT unnest(child_table_1) AS e, _model_id AS doc_model_id FROM order_docs)
WHERE e IS NOT NULL
