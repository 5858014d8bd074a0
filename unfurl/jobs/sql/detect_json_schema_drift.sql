-- Top-level keys of the export's objects, their JSON kinds and whether the model knows them.
WITH objects AS (
  SELECT line_id, raw FROM order_doc_json
  WHERE NOT regexp_full_match(raw, '\s*') AND json_valid(raw) AND json_type(raw) = 'OBJECT'),
entries AS (
  SELECT line_id, k AS json_key,
         CASE json_type(json_extract(raw, '$."' || replace(k, '"', '\"') || '"'))
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
  FROM (SELECT line_id, raw, unnest(json_keys(raw)) AS k FROM objects)),
known AS (
  SELECT lower(field_id) AS k FROM model_fields WHERE table_id = 'purchase_order'
  UNION SELECT lower(split_part(array_path, '.', 1)) FROM model_tables WHERE array_path IS NOT NULL)
SELECT json_key, count(DISTINCT line_id) AS lines_with_key, list_sort(list_distinct(list(kind))) AS kinds,
       lower(json_key) IN (SELECT k FROM known) AS in_model
FROM entries GROUP BY json_key
