SELECT _id, coalesce(len(list_filter(child_table_1, lambda x: x IS NOT NULL)), 0)::INT AS lines,
  coalesce(len(list_filter(child_table_2, lambda x: x IS NOT NULL)), 0)::INT AS notes,
  coalesce(len(list_filter(system_table_1, lambda x: x IS NOT NULL)), 0)::INT AS audit_entries, true AS unchanged
FROM order_docs
