SELECT message_id, event_timestamp, strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S-%U') AS stamp
FROM v WHERE event_timestamp IS NOT NULL
