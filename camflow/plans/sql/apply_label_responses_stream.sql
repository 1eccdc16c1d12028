, s AS (
  SELECT k.message_id, c.chosen_request_id, c.label_annotations, k.n_failed, f.error.message AS last_error
  FROM call_counts k LEFT JOIN chosen c USING (message_id)
  LEFT JOIN (SELECT * FROM failed_calls WHERE rn = 1) f USING (message_id)
)
SELECT v.message_id, v.camera_id, v.event_timestamp, (v.event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
       'gs://frames-archive-example/temp/df/out-' || strftime(v.event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S-%U')
       || '-bytes-' || v.n_bytes || '-rand-' ||
       list_aggregate(list_transform(range(8), lambda i:
         substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789',
                (('0x' || substr(sha256(v.message_id), 4 * i + 1, 4))::INT % 62) + 1, 1)), 'string_agg', '') || '.jpg' AS frame_path,
       v.n_bytes,
       CASE WHEN s.chosen_request_id IS NOT NULL THEN len(list_filter(s.label_annotations, lambda l: l.description IN ('Car', 'Truck')
             AND l.score IS NOT NULL AND l.score::DOUBLE > 0.9::DOUBLE)) > 0 END AS is_car,
       CASE WHEN s.chosen_request_id IS NOT NULL THEN to_json(list_transform(s.label_annotations,
             lambda l: {'description': l.description, 'score': l.score}))::VARCHAR END AS labels,
       CASE WHEN s.chosen_request_id IS NULL THEN CASE WHEN s.n_failed > 0 THEN s.last_error ELSE 'no response' END END AS label_error
FROM v LEFT JOIN s USING (message_id)
WHERE v.event_timestamp IS NOT NULL
