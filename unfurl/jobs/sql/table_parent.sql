-- The parent target after one load: fitted to its declared columns, in their order.
SELECT _id, CAST(NULL AS VARCHAR) AS "Name",
       _created_by._id AS _created_by___id, _created_by."Name" AS _created_by__Name,
       _created_by.Kind AS _created_by__Kind, CAST(to_json(_created_by) AS VARCHAR) AS _created_by,
       CASE WHEN regexp_full_match(_currency_field.v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(_currency_field.v, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END AS _currency_field__value,
       _currency_field.unit AS _currency_field__unit, _currency_field.dv AS _currency_field__display_value,
       _created_at.dv AS _created_at__display_value, _created_at.v AT TIME ZONE 'UTC' AS _created_at__value,
       _created_at.td AS _created_at__timedelta, _created_at.tz AS _created_at__timezone,
       _modified_at.dv AS _modified_at__display_value, _modified_at.v AT TIME ZONE 'UTC' AS _modified_at__value,
       _modified_at.td AS _modified_at__timedelta, _modified_at.tz AS _modified_at__timezone,
       CASE WHEN length(status) <= 16 THEN status END AS status,
       CASE WHEN length(description) <= 4000 THEN description END AS "Description",
       _approved_by._id AS _approved_by___id, _approved_by."Name" AS _approved_by__Name,
       _approved_by.Kind AS _approved_by__Kind, CAST(to_json(_approved_by) AS VARCHAR) AS _approved_by,
       CASE WHEN regexp_full_match(_tax_field['v'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(_tax_field['v'], ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END AS _tax_field__value,
       _tax_field['unit'] AS _tax_field__unit, _tax_field['dv'] AS _tax_field__display_value,
       CAST(to_json(list_transform(_watchers, lambda w: w._id)) AS VARCHAR) AS _watchers___id,
       CAST(to_json(_watchers) AS VARCHAR) AS _watchers
FROM order_docs
