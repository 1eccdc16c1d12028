-- Shared definitions: validated rows, distinct valid frames, chosen calls,
-- labelled frames. Times are UTC (the session time zone must be UTC).
WITH raw AS (
  SELECT message_id, payload, attributes, publish_time,
         map_contains(attributes, 'event_timestamp') AS has_time,
         attributes['event_timestamp'] AS ts_text,
         CASE WHEN map_contains(attributes, 'camera_id') THEN attributes['camera_id'] ELSE 'default' END AS camera_id,
         octet_length(payload)::BIGINT AS n_bytes
  FROM frame_messages
),
v AS (
  SELECT *,
    CASE
      WHEN NOT has_time THEN NULL
      WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
        THEN try_cast(ts_text AS TIMESTAMPTZ)
      WHEN regexp_full_match(ts_text, '[0-9]{1,19}') AND try_cast(ts_text AS BIGINT) <= 253402300799999
        THEN epoch_ms(try_cast(ts_text AS BIGINT))::TIMESTAMPTZ
    END AS event_timestamp
  FROM raw
),
vr AS (
  SELECT *, CASE WHEN NOT has_time THEN 'missing_time' WHEN event_timestamp IS NULL THEN 'bad_time' END AS reject_reason
  FROM v
),
frames AS (
  SELECT DISTINCT ON (message_id) message_id, camera_id, event_timestamp, publish_time, n_bytes
  FROM v WHERE event_timestamp IS NOT NULL
),
ok_calls AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM label_responses WHERE error IS NULL AND label_annotations IS NOT NULL
),
chosen AS (
  SELECT message_id, request_id AS chosen_request_id, label_annotations FROM ok_calls WHERE rn = 1
),
failed_calls AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM label_responses WHERE error IS NOT NULL
),
call_counts AS (
  SELECT message_id, count(*) AS n_calls, count(error) AS n_failed FROM label_responses GROUP BY message_id
),
labeled AS (
  SELECT f.*, c.label_annotations,
         len(list_filter(c.label_annotations, lambda l: l.description IN ('Car', 'Truck')
             AND l.score IS NOT NULL AND l.score::DOUBLE > 0.9::DOUBLE)) > 0 AS is_car
  FROM frames f JOIN chosen c USING (message_id)
),
shown AS (
  SELECT l.*, d.description
  FROM labeled l,
       (SELECT DISTINCT unnest(list_filter(l.label_annotations, lambda x: x.description IN ('Car', 'Truck', 'Boat')
          AND x.score IS NOT NULL AND x.score::DOUBLE > 0.9::DOUBLE)).description AS description) d
)
