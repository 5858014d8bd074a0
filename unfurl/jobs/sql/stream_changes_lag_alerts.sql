WITH late AS (
  SELECT DISTINCT event_id, doc_id, full_doc, epoch_us(arrived_at) - epoch_us(cluster_ts) AS lag
  FROM doc_changes
  WHERE epoch_us(arrived_at) - epoch_us(cluster_ts) > 86400000000
)
SELECT doc_id, count(*) AS late_events, list(event_id ORDER BY event_id) AS late_event_ids,
  max(lag) // 1000000 AS max_lag_seconds, last(full_doc ORDER BY event_id) AS document
FROM late
GROUP BY doc_id
