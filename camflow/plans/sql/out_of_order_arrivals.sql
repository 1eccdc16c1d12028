, m AS (
  SELECT a.camera_id, a.message_id,
         max(b.event_timestamp) FILTER (WHERE b.publish_time < a.publish_time) AS seen_max,
         any_value(a.event_timestamp) AS ts
  FROM frames a JOIN frames b ON a.camera_id IS NOT DISTINCT FROM b.camera_id
  GROUP BY a.camera_id, a.message_id
)
SELECT camera_id, count(*) AS n_frames, count(*) FILTER (WHERE seen_max > ts) AS n_out_of_order,
       max(CASE WHEN seen_max > ts THEN (epoch_us(seen_max) - epoch_us(ts)) / 1e6 END) AS max_reorder_s
FROM m GROUP BY camera_id
