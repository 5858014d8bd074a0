-- The last-change composite as value, display value, timedelta and timezone, uninterpreted.
SELECT _id,
       _modified_at.v AS _modified_at__value,
       _modified_at.dv AS _modified_at__display_value,
       _modified_at.td AS _modified_at__timedelta,
       _modified_at.tz AS _modified_at__timezone
FROM order_docs
