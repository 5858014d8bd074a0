-- One row per exported document with its element counts (NULL for a NULL array).
SELECT _id, _model_id, status, _created_at.v AS created_at,
       CAST(len(child_table_1) AS INTEGER) AS n_lines,
       CAST(len(child_table_2) AS INTEGER) AS n_notes,
       CAST(len(system_table_1) AS INTEGER) AS n_audit
FROM order_docs
