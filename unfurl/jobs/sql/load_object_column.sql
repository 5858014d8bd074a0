-- The creator struct as compact JSON keeping NULL members.
SELECT _id, CAST(to_json(_created_by) AS VARCHAR) AS _created_by FROM order_docs
