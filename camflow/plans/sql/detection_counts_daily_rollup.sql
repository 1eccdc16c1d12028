, d AS (SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, camera_id, message_id, description FROM shown)
SELECT event_date, camera_id, description, 'class' AS level, count(*) AS n_frames FROM d GROUP BY 1, 2, 3
UNION ALL
SELECT event_date, camera_id, NULL, 'camera', count(DISTINCT message_id) FROM d GROUP BY 1, 2
UNION ALL
SELECT event_date, NULL, NULL, 'day', count(DISTINCT message_id) FROM d GROUP BY 1
