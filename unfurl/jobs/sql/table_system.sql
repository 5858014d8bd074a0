-- The audit-trail target after one load: non-NULL entries, fitted.
SELECT e._id, CAST(NULL AS VARCHAR) AS "Name",
       e._created_by._id AS _created_by___id, e._created_by."Name" AS _created_by__Name,
       e._created_by.Kind AS _created_by__Kind, CAST(to_json(e._created_by) AS VARCHAR) AS _created_by,
       e._created_at.dv AS _created_at__display_value, e._created_at.v AT TIME ZONE 'UTC' AS _created_at__value,
       e._created_at.td AS _created_at__timedelta, e._created_at.tz AS _created_at__timezone,
       CASE WHEN length(e.action) <= 32 THEN e.action END AS action
FROM (SELECT unnest(system_table_1) AS e FROM order_docs)
WHERE e IS NOT NULL
