, h AS (
  SELECT camera_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS n_frames, count(*) FILTER (WHERE is_car) AS n_car
  FROM labeled GROUP BY 1, 2
),
usual AS (
  SELECT a.camera_id, a.hour_start, a.n_frames, a.n_car, sum(b.n_frames)::HUGEINT + 2 AS seen, sum(b.n_car)::HUGEINT + 1 AS flagged
  FROM h a LEFT JOIN h b ON b.camera_id = a.camera_id AND b.hour_start <> a.hour_start
    AND hour(b.hour_start AT TIME ZONE 'UTC') = hour(a.hour_start AT TIME ZONE 'UTC')
  GROUP BY ALL
)
SELECT camera_id, hour_start, n_frames, n_car, n_frames * flagged::DOUBLE / seen AS expected_car,
       (n_car * seen - n_frames * flagged) * (n_car * seen - n_frames * flagged) > 9 * n_frames * flagged * (seen - flagged) AS unusual
FROM usual
