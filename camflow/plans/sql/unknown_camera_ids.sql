, u AS (SELECT camera_id, count(*) AS n_rows, count(DISTINCT message_id) AS n_messages,
               min(publish_time) AS first_publish, max(publish_time) AS last_publish
        FROM raw WHERE camera_id <> 'default' AND camera_id NOT IN (SELECT camera_id FROM cameras) GROUP BY 1),
n AS (SELECT DISTINCT camera_id AS norm, camera_id AS near_match FROM cameras)
SELECT u.*, n.near_match FROM u LEFT JOIN n ON n.norm = lower(regexp_replace(u.camera_id, '^\s+|\s+$', '', 'g'))
