-- Parent rows per UTC creation date (NULL date for a NULL instant).
SELECT CAST(_created_at.v AT TIME ZONE 'UTC' AS DATE) AS created_date, count(*) AS "rows" FROM order_docs GROUP BY 1
