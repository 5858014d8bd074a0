-- The creator composite as id, whole struct, name and kind.
SELECT _id,
       _created_by._id AS _created_by___id,
       _created_by AS _created_by,
       _created_by."Name" AS _created_by__Name,
       _created_by.Kind AS _created_by__Kind
FROM order_docs
