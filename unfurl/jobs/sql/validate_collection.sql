-- Documents breaking each data rule.
SELECT 'missing_created_at' AS rule, count(*) FILTER (WHERE _created_at IS NULL OR _created_at.v IS NULL) AS "rows" FROM order_docs
UNION ALL SELECT 'bad_amount', count(*) FILTER (WHERE _currency_field.v IS NOT NULL AND (CASE WHEN regexp_full_match(_currency_field.v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(_currency_field.v, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END) IS NULL) FROM order_docs
UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE status IS NULL OR lower(trim(status)) NOT IN ('draft', 'submitted', 'approved', 'closed', 'cancelled')) FROM order_docs
UNION ALL SELECT 'modified_before_created', count(*) FILTER (WHERE _modified_at.v < _created_at.v) FROM order_docs
UNION ALL SELECT 'overlong_description', count(*) FILTER (WHERE length(description) > 4000) FROM order_docs
UNION ALL SELECT 'missing_model_id', count(*) FILTER (WHERE _model_id IS NULL) FROM order_docs
UNION ALL SELECT 'null_line_element', count(*) FILTER (WHERE len(list_filter(child_table_1, lambda e: e IS NULL)) > 0) FROM order_docs
