SELECT DISTINCT message_id,
       list_aggregate(list_transform(range(8), lambda i:
         substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789',
                (('0x' || substr(sha256(message_id), 4 * i + 1, 4))::INT % 62) + 1, 1)), 'string_agg', '') AS suffix
FROM frame_messages
