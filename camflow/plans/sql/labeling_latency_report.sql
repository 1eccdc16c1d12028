, c AS (SELECT message_id, requested_at FROM ok_calls WHERE rn = 1),
l AS (SELECT f.camera_id, (f.event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
             (epoch_us(c.requested_at) - epoch_us(f.publish_time)) / 1e6 AS lat
      FROM frames f JOIN c USING (message_id))
SELECT camera_id, event_date, count(*) AS n_frames, avg(lat) AS mean_latency_s, max(lat) AS max_latency_s,
       count(*) FILTER (WHERE lat > 60) AS n_slow
FROM l GROUP BY 1, 2
