-- Target columns filled by name, in the target's order.
SELECT status, _created_by._id AS _created_by___id, _id FROM order_docs
