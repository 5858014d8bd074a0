-- The description when at most 4000 characters long, with an overflow flag.
SELECT _id,
       CASE WHEN length(description) <= 4000 THEN description END AS description,
       coalesce(length(description) > 4000, false) AS overflow
FROM order_docs
