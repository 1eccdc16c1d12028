SELECT date_trunc('hour', event_timestamp) AS window_start, camera_id, description, count(*) AS n_frames
FROM shown GROUP BY 1, 2, 3
