SELECT message_id, camera_id, event_timestamp, publish_time, n_bytes, reject_reason FROM vr
