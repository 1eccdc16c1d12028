SELECT message_id, camera_id, event_timestamp,
       'gs://frames-archive-example/temp/df/out-' || strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S-%U')
       || '-bytes-' || n_bytes || '-rand-' ||
       list_aggregate(list_transform(range(8), lambda i:
         substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789',
                (('0x' || substr(sha256(message_id), 4 * i + 1, 4))::INT % 62) + 1, 1)), 'string_agg', '') || '.jpg' AS frame_path
FROM labeled
WHERE is_car AND ('0x' || substr(sha256('review:' || message_id), 1, 8))::BIGINT % 10000 < 100
