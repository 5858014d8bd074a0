-- The order-line target after one load: non-NULL lines with the document id, fitted.
SELECT e._id, CAST(NULL AS VARCHAR) AS "Name",
       CASE WHEN length(doc_id) <= 24 THEN doc_id END AS _parent_id,
       e._created_by._id AS _created_by___id, e._created_by."Name" AS _created_by__Name,
       e._created_by.Kind AS _created_by__Kind, CAST(to_json(e._created_by) AS VARCHAR) AS _created_by,
       e._created_at.dv AS _created_at__display_value, e._created_at.v AT TIME ZONE 'UTC' AS _created_at__value,
       e._created_at.td AS _created_at__timedelta, e._created_at.tz AS _created_at__timezone,
       CASE WHEN regexp_full_match(e._currency_field.v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(e._currency_field.v, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END AS _currency_field__value,
       e._currency_field.unit AS _currency_field__unit, e._currency_field.dv AS _currency_field__display_value,
       CASE WHEN length(e.sku) <= 16 THEN e.sku END AS sku,
       CAST(e.qty AS DECIMAL(38,0)) AS qty
FROM (SELECT unnest(child_table_1) AS e, _id AS doc_id FROM order_docs)
WHERE e IS NOT NULL
