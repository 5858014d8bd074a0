-- Distinct events per hour of change time and operation, late arrivals and the largest lag.
WITH events AS (SELECT DISTINCT event_id, op, cluster_ts, arrived_at FROM doc_changes)
SELECT time_bucket(INTERVAL 1 HOUR, cluster_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, cluster_ts) + INTERVAL 1 HOUR AS window_end,
       op, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(cluster_ts) > 3600000000) AS late_events,
       CAST(floor(max(epoch_us(arrived_at) - epoch_us(cluster_ts)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM events GROUP BY 1, 2, 3
