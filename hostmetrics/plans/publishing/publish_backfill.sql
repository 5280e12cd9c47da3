SELECT sample_id, resource_name, 'system-resource-metrics' AS topic, server_name AS msg_key,
       to_json(plain_value)::VARCHAR AS msg_value
FROM sample_messages
