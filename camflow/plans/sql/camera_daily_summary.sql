SELECT f.camera_id, (f.event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS n_frames,
       sum(f.n_bytes)::BIGINT AS total_bytes, min(f.event_timestamp) AS first_event, max(f.event_timestamp) AS last_event,
       count(l.message_id) AS n_labeled, count(*) FILTER (WHERE l.is_car) AS n_car
FROM frames f LEFT JOIN labeled l USING (message_id)
GROUP BY 1, 2
