, fp AS (SELECT message_id, min(publish_time) AS first_publish FROM frame_messages GROUP BY 1),
g AS (
  SELECT date_trunc('hour', s.event_timestamp) AS window_start, s.camera_id, s.description,
         count(*) FILTER (WHERE fp.first_publish < TIMESTAMPTZ '2025-03-20 00:00:00+00') AS n_before,
         count(*) AS n_after
  FROM shown s JOIN fp USING (message_id) GROUP BY 1, 2, 3
)
SELECT * FROM g WHERE n_before <> n_after
