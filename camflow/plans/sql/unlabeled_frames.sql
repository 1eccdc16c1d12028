SELECT f.message_id, f.camera_id, f.event_timestamp, coalesce(k.n_calls, 0) AS n_calls, fc.error.code AS last_error_code
FROM frames f LEFT JOIN chosen c USING (message_id) LEFT JOIN call_counts k USING (message_id)
LEFT JOIN (SELECT * FROM failed_calls WHERE rn = 1) fc USING (message_id)
WHERE c.message_id IS NULL
