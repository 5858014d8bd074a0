-- Each event once with its delivery count.
SELECT event_id, any_value(doc_id) AS doc_id, any_value(op) AS op, any_value(cluster_ts) AS cluster_ts, count(*) AS deliveries
FROM doc_changes GROUP BY event_id
