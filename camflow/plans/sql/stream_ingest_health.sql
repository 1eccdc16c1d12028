SELECT camera_id, date_trunc('hour', publish_time) AS publish_hour, count(*) AS n_rows,
       count(reject_reason) AS n_rejected,
       count(*) FILTER (WHERE event_timestamp IS NOT NULL AND epoch_us(publish_time) - epoch_us(event_timestamp) >= 600000000) AS n_late
FROM vr GROUP BY 1, 2
