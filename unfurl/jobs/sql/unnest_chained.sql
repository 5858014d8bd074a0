-- Charges of every line, inheriting the line's (filled) model id and the line id.
WITH lines AS (
  SELECT e._id AS line_id, coalesce(e._model_id, doc_model_id) AS model_id, e.charges AS charges
  FROM (SELECT unnest(child_table_1) AS e, _model_id AS doc_model_id FROM order_docs)
  WHERE e IS NOT NULL)
SELECT model_id AS _model_id, c.kind, c.rate, line_id AS _line_id
FROM (SELECT unnest(charges) AS c, model_id, line_id FROM lines)
WHERE c IS NOT NULL
