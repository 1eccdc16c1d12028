SELECT message_id, event_timestamp, strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS wire_time
FROM v WHERE event_timestamp IS NOT NULL
