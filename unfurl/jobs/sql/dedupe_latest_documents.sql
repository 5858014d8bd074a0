-- Versions per document id and the status and change time of the latest one.
SELECT _id, count(*) AS versions, count(DISTINCT order_docs) AS distinct_versions,
       first(status ORDER BY _modified_at.v DESC NULLS LAST, status DESC NULLS LAST) AS status,
       max(_modified_at.v) AS modified_at
FROM order_docs GROUP BY _id
