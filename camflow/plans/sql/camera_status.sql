, a AS (SELECT max(publish_time) AS as_of FROM frame_messages),
p AS (SELECT camera_id, count(*) AS n_frames, max(event_timestamp) AS last_event FROM frames GROUP BY 1),
j AS (
  SELECT c.camera_id, c.site, coalesce(p.n_frames, 0) AS n_frames, p.last_event,
         (epoch_us(a.as_of) - epoch_us(p.last_event)) / 3.6e9 AS silent_hours, c.retired_at, a.as_of
  FROM cameras c CROSS JOIN a LEFT JOIN p ON p.camera_id = c.camera_id
)
SELECT camera_id, site, n_frames, last_event, silent_hours,
       CASE WHEN retired_at IS NOT NULL AND retired_at <= as_of THEN 'retired'
            WHEN n_frames = 0 THEN 'never_seen' WHEN silent_hours > 24 THEN 'stale' ELSE 'active' END AS status
FROM j
