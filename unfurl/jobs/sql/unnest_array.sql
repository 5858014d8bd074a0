-- One row per non-NULL order line, members as columns.
SELECT e._id, e._model_id, e._created_by, e._created_at, e.sku, e.qty, e._currency_field, e.charges
FROM (SELECT unnest(child_table_1) AS e FROM order_docs)
WHERE e IS NOT NULL
