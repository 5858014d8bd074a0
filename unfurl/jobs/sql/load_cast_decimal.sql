-- The amount text as decimal(38,10) where it writes a fitting number, else NULL.
SELECT _id, amount_text, amount, (amount IS NOT NULL OR amount_text IS NULL) AS valid
FROM (SELECT _id, _currency_field.v AS amount_text, CASE WHEN regexp_full_match(_currency_field.v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(_currency_field.v, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END AS amount FROM order_docs)
