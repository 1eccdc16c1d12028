, o AS (
  SELECT camera_id, message_id, event_timestamp,
         lag(event_timestamp) OVER (PARTITION BY camera_id ORDER BY event_timestamp, message_id) AS prev
  FROM frames
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_timestamp) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY camera_id ORDER BY event_timestamp, message_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT camera_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS n_frames,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS duration_s
FROM s GROUP BY camera_id, sid
