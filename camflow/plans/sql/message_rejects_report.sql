SELECT camera_id, reject_reason, count(*) AS n_rows, count(DISTINCT message_id) AS n_messages,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM vr WHERE reject_reason IS NOT NULL GROUP BY 1, 2
