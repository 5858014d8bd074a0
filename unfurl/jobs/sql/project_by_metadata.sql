-- Every parent field in model order, expanded by kind (fields absent from the data emit nothing).
SELECT _id, _model_id,
       _created_by._id AS _created_by___id, _created_by AS _created_by,
       _created_by."Name" AS _created_by__Name, _created_by.Kind AS _created_by__Kind,
       _created_at.v AS _created_at__value, _created_at.dv AS _created_at__display_value,
       _created_at.td AS _created_at__timedelta, _created_at.tz AS _created_at__timezone,
       _currency_field.v AS _currency_field__value, _currency_field.unit AS _currency_field__unit,
       _currency_field.dv AS _currency_field__display_value,
       _modified_at.v AS _modified_at__value, _modified_at.dv AS _modified_at__display_value,
       _modified_at.td AS _modified_at__timedelta, _modified_at.tz AS _modified_at__timezone,
       status,
       _approved_by._id AS _approved_by___id, _approved_by AS _approved_by,
       _approved_by."Name" AS _approved_by__Name, _approved_by.Kind AS _approved_by__Kind,
       description,
       _tax_field['v'] AS _tax_field__value, _tax_field['unit'] AS _tax_field__unit,
       _tax_field['dv'] AS _tax_field__display_value,
       list_transform(_watchers, lambda w: w._id) AS _watchers___id, _watchers AS _watchers,
       list_transform(_watchers, lambda w: w."Name") AS _watchers__Name,
       list_transform(_watchers, lambda w: w.Kind) AS _watchers__Kind
FROM order_docs
