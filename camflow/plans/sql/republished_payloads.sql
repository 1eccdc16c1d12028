, d AS (SELECT DISTINCT ON (message_id) message_id, camera_id, payload, publish_time FROM raw WHERE n_bytes > 0)
SELECT camera_id, sha256(payload) AS payload_sha256, count(*) AS n_messages, list_sort(list(message_id)) AS message_ids,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM d GROUP BY camera_id, payload HAVING count(*) >= 2
