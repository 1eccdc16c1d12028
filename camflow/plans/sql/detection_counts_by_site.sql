SELECT c.site, (s.event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, s.description, count(*) AS n_frames,
       count(DISTINCT s.camera_id) AS n_cameras
FROM shown s LEFT JOIN cameras c ON c.camera_id = s.camera_id AND s.camera_id <> 'default'
GROUP BY 1, 2, 3
