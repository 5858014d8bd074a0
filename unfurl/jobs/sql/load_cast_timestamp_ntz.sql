-- The creation instant as UTC wall clock and as wall clock at +05:30.
SELECT _id,
       _created_at.v AT TIME ZONE 'UTC' AS created_utc,
       (_created_at.v AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS created_local
FROM order_docs
