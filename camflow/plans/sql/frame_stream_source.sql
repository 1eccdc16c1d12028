SELECT message_id, payload, attributes, publish_time FROM frame_messages
