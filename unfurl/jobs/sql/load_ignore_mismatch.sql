-- Produced columns the target lacks are dropped; the target-only column is NULL.
SELECT _id, CAST(NULL AS VARCHAR) AS "Name", status FROM order_docs
