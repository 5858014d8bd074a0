-- Order and line amounts that cannot be stored as decimal(38,10).
SELECT 'purchase_order' AS table_id, _id, _currency_field.v AS amount_text FROM order_docs
WHERE _currency_field.v IS NOT NULL AND (CASE WHEN regexp_full_match(_currency_field.v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(_currency_field.v, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END) IS NULL
UNION ALL
SELECT 'purchase_order.child_table_1', e._id, e._currency_field.v
FROM (SELECT unnest(child_table_1) AS e FROM order_docs)
WHERE e IS NOT NULL AND e._currency_field.v IS NOT NULL AND (CASE WHEN regexp_full_match(e._currency_field.v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(e._currency_field.v, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END) IS NULL
