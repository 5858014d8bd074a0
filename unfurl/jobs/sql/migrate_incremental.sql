-- The parent after two incremental runs split at 2023-01-01: the latest version of each document.
WITH runs AS (
  SELECT _id, status, _currency_field.v AS amount_text, _modified_at.v AS modified_at,
         CASE WHEN _modified_at.v IS NULL OR _modified_at.v < TIMESTAMPTZ '2023-01-01 00:00:00+00' THEN 1 ELSE 2 END AS run
  FROM order_docs)
SELECT _id, status, amount_text, modified_at, run FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY run DESC, modified_at DESC NULLS LAST, status DESC NULLS LAST) AS rn FROM runs)
WHERE rn = 1
