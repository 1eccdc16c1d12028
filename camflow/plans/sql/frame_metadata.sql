SELECT v.message_id, v.camera_id, v.event_timestamp, (v.event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
       v.n_bytes, 'temp/df/out-' || strftime(v.event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S-%U')
       || '-bytes-' || v.n_bytes || '-rand-' ||
       list_aggregate(list_transform(range(8), lambda i:
         substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789',
                (('0x' || substr(sha256(v.message_id), 4 * i + 1, 4))::INT % 62) + 1, 1)), 'string_agg', '') || '.jpg' AS blob_name,
       'gs://frames-archive-example/' || 'temp/df/out-' || strftime(v.event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S-%U')
       || '-bytes-' || v.n_bytes || '-rand-' ||
       list_aggregate(list_transform(range(8), lambda i:
         substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789',
                (('0x' || substr(sha256(v.message_id), 4 * i + 1, 4))::INT % 62) + 1, 1)), 'string_agg', '') || '.jpg' AS frame_path
FROM v WHERE v.event_timestamp IS NOT NULL
