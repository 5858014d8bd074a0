-- Plain text fields copied exactly.
SELECT _id, status, description FROM order_docs
