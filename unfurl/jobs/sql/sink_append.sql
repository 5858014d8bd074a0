-- Two appends of every parent row: twice the rows per id.
SELECT _id, 2 * count(*) AS copies FROM order_docs GROUP BY _id
