-- The order amount composite as three text columns, unparsed.
SELECT _id,
       _currency_field.v AS _currency_field__value,
       _currency_field.unit AS _currency_field__unit,
       _currency_field.dv AS _currency_field__display_value
FROM order_docs
