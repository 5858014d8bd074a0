-- The creation instant as fixed text with six fraction digits, in UTC.
SELECT _id, strftime(_created_at.v AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS created_text FROM order_docs
