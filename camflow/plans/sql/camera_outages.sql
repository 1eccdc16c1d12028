, d AS (SELECT DISTINCT camera_id, event_timestamp FROM frames),
o AS (SELECT camera_id, lag(event_timestamp) OVER (PARTITION BY camera_id ORDER BY event_timestamp) AS gap_start,
             event_timestamp AS gap_end FROM d)
SELECT camera_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes
FROM o WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 900000000
