-- The void field emits nothing; the typed all-NULL field is kept.
SELECT _id, CAST(NULL AS VARCHAR) AS _empty_note FROM order_docs
