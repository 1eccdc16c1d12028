SELECT camera_id, count(*) AS n_frames, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       CASE WHEN epoch_us(max(event_timestamp)) <> epoch_us(min(event_timestamp))
            THEN count(*) / ((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6) END AS rate
FROM frames GROUP BY 1
