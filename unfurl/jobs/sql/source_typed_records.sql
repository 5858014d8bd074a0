-- Typed fields of every export line that is one JSON object.
SELECT line_id,
       json_extract_string(raw, '$._id') AS _id,
       json_extract_string(raw, '$._model_id') AS _model_id,
       json_extract_string(raw, '$._created_by._id') AS created_by_id,
       CAST(json_extract_string(raw, '$._created_at.v') AS TIMESTAMPTZ) AS created_at,
       json_extract_string(raw, '$._currency_field.v') AS amount_text,
       json_extract_string(raw, '$.status') AS status,
       CAST(json_array_length(raw, '$.child_table_1') AS INTEGER) AS line_count
FROM order_doc_json
WHERE NOT regexp_full_match(raw, '\s*') AND json_valid(raw) AND json_type(raw) = 'OBJECT'
