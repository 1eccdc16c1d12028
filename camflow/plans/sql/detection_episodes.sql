, f AS (
  SELECT message_id, camera_id, event_timestamp, is_car,
         list_max(list_transform(list_filter(label_annotations, lambda x: x.description IN ('Car', 'Truck')
           AND x.score IS NOT NULL), lambda x: x.score)) AS best,
         lag(event_timestamp) OVER w AS prev_ts, lag(is_car) OVER w AS prev_car
  FROM labeled WINDOW w AS (PARTITION BY camera_id ORDER BY event_timestamp, message_id)
), g AS (
  SELECT *, sum(CASE WHEN is_car AND (prev_ts IS NULL OR NOT prev_car
                  OR epoch_us(event_timestamp) - epoch_us(prev_ts) > 10000000) THEN 1 ELSE 0 END)
            OVER (PARTITION BY camera_id ORDER BY event_timestamp, message_id ROWS UNBOUNDED PRECEDING) AS eid
  FROM f
)
SELECT camera_id, min(event_timestamp) AS episode_start, max(event_timestamp) AS episode_end,
       count(*) AS n_frames, max(best) AS max_score
FROM g WHERE is_car GROUP BY camera_id, eid
