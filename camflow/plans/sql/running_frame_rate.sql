, o AS (
  SELECT message_id, camera_id, event_timestamp,
         row_number() OVER (PARTITION BY camera_id ORDER BY event_timestamp, message_id) AS frames_so_far,
         min(event_timestamp) OVER (PARTITION BY camera_id) AS first_ts
  FROM frames
), r AS (
  SELECT *, CASE WHEN epoch_us(event_timestamp) <> epoch_us(first_ts)
                 THEN frames_so_far / ((epoch_us(event_timestamp) - epoch_us(first_ts)) / 1e6) END AS rate
  FROM o
)
SELECT message_id, camera_id, event_timestamp, frames_so_far, rate,
       CASE WHEN rate IS NOT NULL THEN 'FPS: ' || printf('%.6f', rate) END AS caption
FROM r
