SELECT camera_id, hour(event_timestamp AT TIME ZONE 'UTC')::INT AS hour_of_day, count(*) AS n_frames,
       count(*) FILTER (WHERE is_car) AS n_car, count(DISTINCT (event_timestamp AT TIME ZONE 'UTC')::DATE)::INT AS n_days,
       (count(*) FILTER (WHERE is_car))::DOUBLE / count(DISTINCT (event_timestamp AT TIME ZONE 'UTC')::DATE) AS car_frames_per_day
FROM labeled GROUP BY 1, 2
