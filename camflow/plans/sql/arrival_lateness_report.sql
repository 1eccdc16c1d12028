, l AS (SELECT camera_id, (epoch_us(publish_time) - epoch_us(event_timestamp)) / 1e6 AS lateness FROM frames)
SELECT camera_id, count(*) AS n_frames, count(*) FILTER (WHERE lateness > 600) AS n_late,
       count(*) FILTER (WHERE lateness < 0) AS n_ahead, max(lateness) AS max_lateness_s
FROM l GROUP BY 1
