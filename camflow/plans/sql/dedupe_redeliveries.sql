SELECT message_id, count(*) AS deliveries, any_value(publish_time) AS publish_time, any_value(n_bytes) AS n_bytes,
       any_value(payload) AS payload, any_value(attributes) AS attributes
FROM raw GROUP BY 1
