, d AS (SELECT DISTINCT ON (message_id) message_id, camera_id, n_bytes, hex(payload) AS h FROM raw),
a AS (
  SELECT message_id, camera_id, n_bytes,
         CASE WHEN n_bytes = 0 THEN ['empty']
              ELSE list_filter([CASE WHEN NOT starts_with(h, 'FFD8') THEN 'no_start_marker' END,
                                CASE WHEN NOT ends_with(h, 'FFD9') OR n_bytes < 2 THEN 'no_end_marker' END,
                                CASE WHEN n_bytes > 16384 THEN 'oversize' END], lambda x: x IS NOT NULL) END AS anomalies
  FROM d
)
SELECT message_id, unnest(anomalies) AS anomaly, camera_id, n_bytes FROM a
