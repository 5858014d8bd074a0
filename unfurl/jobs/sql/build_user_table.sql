WITH places AS (
  SELECT _created_by AS u FROM order_docs
  UNION ALL SELECT _approved_by FROM order_docs
  UNION ALL SELECT unnest(_watchers) FROM order_docs
  UNION ALL SELECT e._created_by FROM (SELECT unnest(child_table_1) AS e FROM order_docs)
  UNION ALL SELECT e._created_by FROM (SELECT unnest(child_table_2) AS e FROM order_docs)
  UNION ALL SELECT e._created_by FROM (SELECT unnest(system_table_1) AS e FROM order_docs)
), users AS (
  SELECT u._id AS id, u.Name AS name, u.Kind AS kind FROM places WHERE u._id IS NOT NULL
), names AS (
  SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, name) AS place
  FROM users WHERE name IS NOT NULL GROUP BY id, name
), kinds AS (
  SELECT id, kind, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, kind) AS place
  FROM users WHERE kind IS NOT NULL GROUP BY id, kind
)
SELECT u.id AS _id, any_value(n.name) AS Name, any_value(k.kind) AS Kind, count(*) AS uses, count(DISTINCT u.name) AS name_spellings
FROM users u
LEFT JOIN names n ON n.id = u.id AND n.place = 1
LEFT JOIN kinds k ON k.id = u.id AND k.place = 1
GROUP BY u.id
