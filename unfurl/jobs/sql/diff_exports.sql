-- Presence of each id in the two exports and whether their latest statuses agree.
WITH c AS (
  SELECT _id, first(status ORDER BY _modified_at.v DESC NULLS LAST, status DESC NULLS LAST) AS status FROM order_docs GROUP BY _id),
e AS (
  SELECT json_extract_string(raw, '$._id') AS _id, arg_max(json_extract_string(raw, '$.status'), line_id) AS status
  FROM order_doc_json
  WHERE NOT regexp_full_match(raw, '\s*') AND json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_type(raw, '$._id') = 'VARCHAR'
  GROUP BY 1)
SELECT coalesce(c._id, e._id) AS _id, c._id IS NOT NULL AS in_collection, e._id IS NOT NULL AS in_export,
       CASE WHEN c._id IS NOT NULL AND e._id IS NOT NULL THEN c.status IS NOT DISTINCT FROM e.status END AS same_status
FROM c FULL OUTER JOIN e ON c._id = e._id
