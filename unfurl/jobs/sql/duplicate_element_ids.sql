-- Line ids held by more than one line element, with how many document rows hold them.
WITH numbered AS (SELECT row_number() OVER () AS rid, child_table_1 FROM order_docs),
elements AS (SELECT rid, e FROM (SELECT rid, unnest(child_table_1) AS e FROM numbered) WHERE e IS NOT NULL AND e._id IS NOT NULL)
SELECT e._id AS line_id, count(*) AS occurrences, count(DISTINCT rid) AS documents
FROM elements GROUP BY e._id HAVING count(*) > 1
