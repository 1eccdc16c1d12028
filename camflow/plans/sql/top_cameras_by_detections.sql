, c AS (SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, camera_id, count(*) AS n_car_frames
        FROM labeled WHERE is_car GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY n_car_frames DESC, encode(camera_id) ASC) AS rank FROM c)
SELECT event_date, rank::INT AS rank, camera_id, n_car_frames FROM r WHERE rank <= 3
