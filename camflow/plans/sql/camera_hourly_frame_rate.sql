SELECT camera_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS n_frames,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       count(*) / nullif((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0, 0) AS rate
FROM frames GROUP BY 1, 2
