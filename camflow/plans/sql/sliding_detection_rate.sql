, w AS (
  SELECT camera_id, is_car,
         unnest(generate_series(0, 3)) AS k,
         (floor(epoch_us(event_timestamp) / 900000000)::BIGINT) AS slot
  FROM labeled
)
SELECT camera_id, make_timestamptz(((slot - k) * 900000000)::BIGINT) AS window_start, count(*) AS n_frames,
       count(*) FILTER (WHERE is_car) AS n_car, (count(*) FILTER (WHERE is_car))::DOUBLE / count(*) AS share
FROM w GROUP BY 1, 2
