SELECT message_id, n_bytes FROM raw
