, d AS (SELECT DISTINCT ON (message_id) * FROM v WHERE event_timestamp IS NOT NULL)
SELECT message_id, payload,
       MAP {'event_timestamp': strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'), 'camera_id': camera_id} AS attributes,
       publish_time
FROM d
